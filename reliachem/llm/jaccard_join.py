"""Near-duplicate groups: an exact Jaccard join of word-shingle sets by PartEnum signatures.

Sets with Jaccard similarity ``t`` or more differ in at most ``(1 - t) / (1 + t)`` of
their joint size.  So when the shingle domain is cut into enough parts, and the larger
set fills more parts than that, some part holds the same shingles in both.  A hash of
each filled part is a signature; sufficiently similar sets share one.  The number of
parts follows the size band of a set, and a set close below the next band signs for
that one too.

1. Measure: size and a 128-bit key of each document's set.  Equal sets form a class.
2. Rule out: a set with a partner has few shingles of its own.  Over a fixed share of
   the domain, count the shingles that other documents have too; most documents end here.
3. Sign the remaining classes, and connect those that share one of their rarer
   signatures into cells.
4. Compare exactly within cells, in blocks of bounded size.  Tasks return link counts
   and spanning links, never the pairs.
5. Connect the links into components.

Counting every link inside a group of near copies takes all its blocks against each
other; that work is spread over tasks, but it grows with the square of the number of
*different* texts in such a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reliachem.llm.components import connected_components
from reliachem.llm.word_hashes import SPACED, hash_runs, hash_words, mix, row_slices
from reliachem.session import ship_package
from reliachem.sources.tables import read_table

#: Share of the shingle domain, in 64ths, over which step 2 counts.
COUNTED = 28
#: Shingles that one task of step 2 gathers, and that one block of step 4 holds, on average.
BUCKET_SHINGLES = 1_000_000
BLOCK_SHINGLES = 250_000
BLOCK_SETS = 512


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Different shingle hashes of each row, ascending, and where each row's begin.

    A row with fewer words than ``width`` has one shingle, its whole sequence; a row
    without words has none.
    """
    words = hash_words(column, SPACED)
    hashes, first = words.runs(width)
    rows = np.searchsorted(words.offsets, first, "right") - 1
    for n in range(1, width):
        short = np.flatnonzero(words.counts == n)
        if len(short):
            hashes = np.concatenate([hashes, hash_runs(words.hashes, n)[words.offsets[short]]])
            rows = np.concatenate([rows, short])
    order = np.argsort(rows, kind="stable")
    hashes, offsets = hashes[order], np.searchsorted(rows[order], np.arange(len(column) + 1))
    for at, end in zip(offsets.tolist(), offsets[1:].tolist(), strict=False):
        hashes[at:end].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[offsets[:-1][offsets[:-1] < len(hashes)]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[offsets]


def _counted(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(58)) < np.uint64(COUNTED)


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])[offsets])


def _keys(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Two 64-bit digests of each set, as columns."""
    sizes = np.diff(offsets).astype(np.uint64)
    return np.stack([mix(_sums(mix(hashes ^ np.uint64(salt)), offsets) + sizes) for salt in (1, 2)], axis=1)


def _binary(items: list[np.ndarray]) -> pa.Array:
    return pa.array([x.tobytes() for x in items], pa.binary())


def measure_sets(docs: DataFrame, width: int) -> DataFrame:
    """Per row of (``id``, ``text``): the set's key, its size, and its shingles in the counted share."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, 1):
                hashes, offsets = shingle_sets(part.column(1), width)
                keys, sizes = _keys(hashes, offsets), np.diff(offsets)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([k.tobytes() if n else None for k, n in zip(keys, sizes, strict=True)], pa.binary()),
                    pa.array(keys[:, 0].view(np.int64)), pa.array(sizes), pa.array(_sums(_counted(hashes).astype(np.int64), offsets)),
                ], ["id", "set_key", "owner", "size", "counted"])

    return docs.mapInArrow(measure, "id long, set_key binary, owner long, size long, counted long")


def count_shared(docs: DataFrame, width: int, n_buckets: int) -> DataFrame:
    """Per set (``short_owner``): how many shingles in the counted share other rows have too, or more.

    Tasks send each shingle once however many of their rows have it, so that a
    frequent one doesn't pile up.  Copies of a text count as other rows.  Sets go by
    the first 48 bits of their owner; two that agree in these get the sum of both.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, owners = [], []
            for part in row_slices(batch, 0):
                h, offsets = shingle_sets(part.column(0), width)
                chosen = _counted(h)
                hashes.append(h[chosen])
                owners.append(np.repeat(_keys(h, offsets)[:, 0] >> np.uint64(16), np.diff(offsets))[chosen])
            h, owner = np.concatenate(hashes), np.concatenate(owners)
            order = np.argsort(h)
            h, owner = h[order], owner[order]
            new = np.concatenate([[True], h[1:] != h[:-1]])[: len(h)]
            repeated = ~new | ~np.concatenate([new[1:], [True]])[: len(h)]
            seen, times = _tally(owner[repeated])
            anywhere = int(seen[0] % np.uint64(n_buckets)) if len(seen) else 0  # tallies needn't meet
            rows = [(anywhere, b"", _pack(seen), times.tobytes())]
            owner = np.where(repeated, np.uint64(0), owner)[new]  # 0: already known to be shared here
            h = h[new]
            scaled = (h >> np.uint64(32)) * np.uint64(n_buckets * 64 // COUNTED)
            bucket = (scaled >> np.uint64(32)).astype(np.int64)
            cuts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]])) if len(h) else []
            short = (h * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)
            rows += [(int(bucket[a]), short[a:b].tobytes(), _pack(owner[a:b]), b"") for a, b in zip(cuts, cuts[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int32(), pa.binary(), pa.binary(), pa.binary()), strict=True)],
                ["bucket", "hashes", "owners", "times"])

    def meet(table: pa.Table) -> pa.Table:
        parts = {c: table.column(c).to_pylist() for c in ("hashes", "owners", "times")}
        known = [i for i, t in enumerate(parts["times"]) if t]
        rest = [i for i, t in enumerate(parts["hashes"]) if t]
        h = np.frombuffer(b"".join(parts["hashes"][i] for i in rest), np.uint32)
        owner = _unpack(b"".join(parts["owners"][i] for i in rest))
        order = np.argsort(h)
        h, owner = h[order], owner[order]
        same = h[1:] == h[:-1]
        met = np.concatenate([same, [False]])[: len(h)] | np.concatenate([[False], same])[: len(h)]
        seen, times = _tally(owner[met & (owner != 0)])
        owners = np.concatenate([seen, _unpack(b"".join(parts["owners"][i] for i in known))])
        times = np.concatenate([times, np.frombuffer(b"".join(parts["times"][i] for i in known), np.int64)])
        return pa.table({"short_owner": owners.view(np.int64), "shared": times})

    sent = docs.select("text").mapInArrow(send, "bucket int, hashes binary, owners binary, times binary")
    met = sent.groupBy("bucket").applyInArrow(meet, "short_owner long, shared long")
    return met.groupBy("short_owner").agg(F.sum("shared").alias("shared"))


def _pack(values: np.ndarray) -> bytes:
    """The lower 48 bits of each value."""
    return values.astype("<u8").view("<u2").reshape(-1, 4)[:, :3].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    parts = np.frombuffer(packed, "<u2").reshape(-1, 3)
    return np.pad(parts, ((0, 0), (0, 1))).view("<u8").ravel()


def _tally(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = np.sort(values)
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.empty(0, np.int64)
    return values[first], np.diff(np.append(first, len(values)))


def signatures(hashes: np.ndarray, percent: int) -> list[tuple[int, np.ndarray]]:
    """PartEnum signatures of one set: for its own size band, and for that of the largest possible partner.

    Small sets have parts of one shingle.  Larger ones get parts of one or two; a set
    then fills far more of them than a partner can change.
    """
    size, found = len(hashes), []
    for band in range(size.bit_length() - 1, (size * 100 // percent).bit_length()):
        part = mix(hashes ^ np.uint64(band + 100)) % np.uint64(1 << (band if band > 6 else 40))
        order = np.argsort(part)
        part = part[order]
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        sums = np.add.reduceat(mix(hashes[order]), first)
        found.append((band, mix(sums + mix(part[first] * np.uint64(64) + np.uint64(band)))))
    return found


def _cells(sets: DataFrame, percent: int) -> DataFrame:
    """Connect the sets that share a signature among their rarest: ``owner`` and ``cell``.

    Partners differ in at most ``most`` shingles, and so in as many signatures.  With the
    signatures of both in order of how many sets have them, the first one in common is
    among the first ``most + 1`` of either.  So each set leaves out its most frequent
    ones, down to that number; those of passages that many documents share go first.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = []
                for owner, shingles in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns), strict=True):
                    hashes = np.frombuffer(shingles, np.uint64)
                    most = len(hashes) * (100 - percent) // percent
                    for band, signed in signatures(hashes, percent):
                        n = len(signed)
                        rows.append((np.full(n, owner), np.full(n, band, np.int32), np.full(n, n - most - 1, np.int32), signed.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*rows, strict=True)], ["owner", "band", "spare", "signature"])

    signed = sets.select("owner", "shingles").mapInArrow(sign, "owner long, band int, spare int, signature long")
    together = Window.partitionBy("signature")
    shared = signed.withColumn("n", F.count("*").over(together)).where("n > 1")
    frequent_first = Window.partitionBy("owner", "band").orderBy(F.desc("n"), F.desc("signature"))
    rare = shared.withColumn("place", F.row_number().over(frequent_first)).where("place > spare")
    cells = connected_components(rare.select("owner", F.min("owner").over(together).alias("first")))
    return cells.select(F.col("node").alias("owner"), F.col("root").alias("cell"))


def compare_sets(keys: list[bytes], sets: list[np.ndarray], copies: np.ndarray, percent: int, across: np.ndarray | None) -> list[tuple]:
    """Exact links of some sets: (key, smallest connected key, number of linked documents) of each linked one.

    ``across`` tells the two sides apart when only pairs between them count.
    """
    sizes = np.array([len(s) for s in sets])
    hashes, member = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(hashes, kind="stable")
    hashes, member = hashes[order], member[order]
    new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    shared = ~new | ~np.concatenate([new[1:], [True]])
    column, member = (np.cumsum(new & shared) - 1)[shared], member[shared]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [at, at + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[member[a:b], column[a:b] - at] = 1
        both += has @ has.T
    linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    np.fill_diagonal(linked, False)
    if across is not None:
        linked &= across[:, None] != across[None, :]
    counts, found, left = linked @ copies, [], set(np.flatnonzero(linked.any(axis=1)).tolist())
    while left:
        group, edge = set(), {left.pop()}
        while edge:
            group |= edge
            edge = set(np.flatnonzero(linked[sorted(edge)].any(axis=0)).tolist()) - group
        left -= group
        root = min(keys[i] for i in group)
        found += [(keys[i], root, int(counts[i])) for i in group]
    return found


def _links(sets: DataFrame, cells: DataFrame, percent: int, n_tasks: int) -> DataFrame:
    """Compare within cells, block by block: (``set_key``, ``root``, ``n_links``) for each block that links a set."""
    members = sets.select("set_key", "owner", "size").join(cells, "owner")
    totals = members.groupBy("cell").agg(F.count("*").alias("n"), F.sum("size").alias("shingles"))
    n_blocks = F.greatest(F.ceil(F.col("n") / BLOCK_SETS), F.ceil(F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    members = members.join(totals.select("cell", n_blocks.alias("n_blocks")), "cell")
    block = F.pmod(F.xxhash64("set_key"), F.col("n_blocks")).cast("int")
    placed = members.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    together = F.pmod(F.xxhash64("cell"), F.lit(n_tasks))  # small cells share tasks
    task = F.when(F.col("n_blocks") == 1, together).otherwise(F.xxhash64("cell", low, high))
    placed = placed.select("set_key", "cell", "block", low.alias("low"), high.alias("high"), task.alias("task"))

    def compare(table: pa.Table) -> pa.Table:
        groups: dict[tuple, list[int]] = {}
        names = zip(*(table.column(c).to_pylist() for c in ("cell", "low", "high")), strict=True)
        for i, name in enumerate(names):
            groups.setdefault(name, []).append(i)
        found = []
        for (_, low, high), rows in groups.items():
            part = table.take(rows)
            sets = [np.frombuffer(x, np.uint64) for x in part.column("shingles").to_pylist()]
            side = part.column("block").to_numpy() if low != high else None
            found += compare_sets(part.column("set_key").to_pylist(), sets, part.column("copies").to_numpy(), percent, side)
        keys, roots, counts = zip(*found, strict=True) if found else ((), (), ())
        return pa.table({"set_key": pa.array(keys, pa.binary()), "root": pa.array(roots, pa.binary()), "n_links": pa.array(counts, pa.int64())})

    placed = sets.select("set_key", "shingles", "copies").join(placed, "set_key")
    return placed.groupBy("task").applyInArrow(compare, "set_key binary, root binary, n_links long")


def near_duplicate_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns one row per row of ``docs``: ``id_col``, ``n_shingles``, ``component_id``
    (the smallest id reachable over links, its own included) and ``n_links`` (rows it
    is linked with directly, copies included).  Null, empty and blank texts have no
    shingles and no links.  Rows that repeat an id are documents of their own; a null
    id is kept, and is smallest only where a whole group has no other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    rows = measure_sets(docs, width).checkpoint()
    classes = rows.where("size > 0").groupBy("set_key", "owner", "size", "counted").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    total = rows.agg(F.sum("counted")).first()[0] or 0
    buckets = max(64, -(-total // BUCKET_SHINGLES))
    spare = F.floor(F.col("size") * (100 - percent) / 100)  # shingles that a set with a partner may have alone
    shared = F.coalesce("shared", F.lit(0))
    counts = count_shared(docs, width, buckets)
    same_owner = F.shiftrightunsigned("owner", 16) == counts.short_owner
    possible = classes.join(counts, same_owner, "left").where(shared >= F.col("counted") - spare)
    sets = _sets_of(docs, possible.select("set_key", "owner", "first_id", "size", "copies"), width).checkpoint()
    links = _links(sets, _cells(sets, percent), percent, 4 * buckets).checkpoint()
    groups = connected_components(links.select("set_key", "root"))
    counts = links.groupBy("set_key").agg(F.sum("n_links").alias("n_links"))
    linked = groups.join(counts, groups.node == counts.set_key, "left").select("node", "root", "n_links")
    known = classes.join(linked, classes.set_key == linked.node, "left").select(
        "set_key", "first_id", F.coalesce("root", "set_key").alias("root"), (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    least = known.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = known.join(least, "root").select("set_key", "component_id", "n_links")
    return rows.join(known, "set_key", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def _sets_of(docs: DataFrame, classes: DataFrame, width: int) -> DataFrame:
    """The shingles of the given classes, each read from its first document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, 0):
                hashes, offsets = shingle_sets(part.column(0), width)
                sets = [hashes[a:b] for a, b in zip(offsets, offsets[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([_binary(list(_keys(hashes, offsets))), _binary(sets)], ["set_key", "shingles"])

    first = classes.select("first_id").distinct().hint("shuffle_merge")
    texts = docs.join(first, docs.id.eqNullSafe(first.first_id), "left_semi").select("text")
    sets = texts.mapInArrow(read, "set_key binary, shingles binary").dropDuplicates(["set_key"])
    return sets.join(classes.drop("first_id"), "set_key")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share three quarters or more of their five-word shingles."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents"))
