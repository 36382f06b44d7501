"""Find benchmark passages inside training documents: a prefix-filtered containment join.

Each benchmark item is cut into windows of ``window`` consecutive words; an item
with fewer is one window.  A document contains a window when the same words
stand in it side by side.  To contain a window a document must contain its
rarest shingle, so that one shingle is the whole prefix that has to be joined:

1. Count the benchmark's shingles in all documents, and give every window its
   rarest one.
2. Look up each document's shingles among those prefixes.
3. A match fixes where the window would begin; drop those that would cross the
   ends of the document, and compare the rest word by word.

The benchmark is a stated query set.  Its windows are broadcast in blocks of at
most ``block_windows``; each further block is one more pass over the documents,
so a benchmark of any size is searched whole in bounded memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reliachem.llm.word_hashes import ALPHANUMERIC, Words, distinct, hash_runs, hash_words, row_slices
from reliachem.session import ship_package
from reliachem.sources.tables import read_table

SHINGLE = 3
FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hit_spans", T.ArrayType(T.ArrayType(T.IntegerType()))),
    T.StructField("items", T.ArrayType(T.StringType())),
])
_FOUND_ARROW = pa.struct([
    ("n_words", pa.int64()), ("hit_spans", pa.list_(pa.list_(pa.int32()))), ("items", pa.list_(pa.string())),
])


@dataclass
class Windows:
    """Benchmark windows: word hashes (short windows padded with 0), lengths, and the items of each."""

    words: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_offsets: np.ndarray

    def shingles(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every shingle of every window: its hash, its window and its place there."""
        found = []
        for length in distinct(self.lengths):
            rows, n = np.flatnonzero(self.lengths == length), min(SHINGLE, int(length))
            for place in range(length - n + 1):
                hashes = np.array([hash_runs(w, n)[0] for w in self.words[rows, place : place + n]], np.uint64)
                found.append((hashes, rows, np.full(len(rows), place)))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def benchmark_windows(items: DataFrame, item_col: str, text_col: str, window: int) -> DataFrame:
    """One row per different window: its word hashes and the sorted names of the items that have it."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, names, rows = hash_words(batch.column(1), ALPHANUMERIC), [], []
            for name, at, end in zip(batch.column(0).to_pylist(), words.offsets, words.offsets[1:], strict=False):
                for first in range(at, max(at + (end > at), end - window + 1)):
                    names.append(name)
                    rows.append(words.hashes[first : min(end, first + window)].view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(rows, pa.list_(pa.int64()))], ["item", "words"])

    narrow = items.select(F.col(item_col).cast("string"), F.col(text_col).cast("string"))
    cut_up = narrow.mapInArrow(cut, "item string, words array<bigint>")
    return cut_up.groupBy("words").agg(F.sort_array(F.collect_set("item")).alias("items"))


def find_contamination(
    docs: DataFrame, items: DataFrame, *, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
    window: int = 10, keep: list[str] | None = None, result_col: str = "contamination", block_windows: int = 500_000,
) -> DataFrame:
    """Add to each document what it holds of the benchmark.

    Returns one row per row of ``docs``: the columns in ``keep`` (all by default)
    and the struct ``result_col`` of ``n_words``, ``hit_spans`` (word positions
    inside any occurrence of a window, as [start, end) runs that don't touch) and
    ``items`` (sorted names of the items with occurring windows).  A column of
    that name is replaced.  A null or empty text has no words and no hits; items
    without words are never found; those without a name have hits, but aren't
    listed; repeated rows each get their own result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    keep = [c for c in (docs.columns if keep is None else keep) if c != result_col]
    found = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text_col}`").cast("string").alias("__text"))
    windows = benchmark_windows(items, item_col, item_text_col, window).withColumn("block", F.lit(0))
    n_blocks = -(-windows.count() // block_windows)
    if n_blocks > 1:
        windows = windows.withColumn("block", F.pmod(F.xxhash64("words"), F.lit(n_blocks)))
    texts = found.select("__text")
    for block in range(max(1, n_blocks)):
        index = _load(windows.where(F.col("block") == block).collect(), window)
        if block:
            found = found.checkpoint()  # else every pass would keep its own index in memory
        found = _search(spark, found, index, _rarity(texts, index), keep, result_col)
    return found.drop("__text")


def _load(rows: list, window: int) -> Windows:
    words = np.zeros((len(rows), window), np.uint64)
    for row, into in zip(rows, words, strict=True):
        into[: len(row.words)] = np.array(row.words, np.int64).view(np.uint64)
    return Windows(
        words, np.array([len(r.words) for r in rows], np.int64), np.array([x for r in rows for x in r["items"]], object),
        np.cumsum([0, *(len(r["items"]) for r in rows)]),
    )


def _lookup(table: np.ndarray, bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Indices of the hashes that are in the sorted table; the bits let most others go at once."""
    maybe = np.flatnonzero(bits[(hashes >> np.uint64(44)).astype(np.int64)])
    at = np.searchsorted(table, hashes[maybe])
    return maybe[table[np.minimum(at, len(table) - 1)] == hashes[maybe]] if len(table) else maybe[:0]


def _bits(table: np.ndarray) -> np.ndarray:
    bits = np.zeros(1 << 20, bool)
    bits[(table >> np.uint64(44)).astype(np.int64)] = True
    return bits


def _rarity(texts: DataFrame, index: Windows) -> dict[int, int]:
    """How often each benchmark shingle occurs in all documents."""
    if not len(index.lengths):
        return {}
    table, lengths = distinct(index.shingles()[0]), distinct(np.minimum(index.lengths, SHINGLE)).tolist()
    known = texts.sparkSession.sparkContext.broadcast((table, _bits(table)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, bits = known.value
        total = np.zeros(len(table), np.int64)
        for batch in batches:
            for part in row_slices(batch, 0):
                words = hash_words(part.column(0), ALPHANUMERIC)
                for n in lengths:
                    hashes, _ = words.runs(n)
                    np.add.at(total, np.searchsorted(table, hashes[_lookup(table, bits, hashes)]), 1)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(table[seen].view(np.int64)), pa.array(total[seen])], ["shingle", "n"])

    counts = texts.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).collect()
    return {int(np.int64(r.shingle).view(np.uint64)): r.n for r in counts}


def _search(spark: SparkSession, docs: DataFrame, index: Windows, rarity: dict[int, int], keep: list[str], result_col: str) -> DataFrame:
    """One pass: join prefixes, verify, and add the hits to those of earlier passes."""
    prefixes = (np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
    if len(index.lengths):
        hashes, windows, places = index.shingles()
        order = np.lexsort((places, hashes, [rarity.get(int(h), 0) for h in hashes], windows))
        first = order[np.concatenate([[True], windows[order][1:] != windows[order][:-1]])]
        first = first[np.argsort(hashes[first], kind="stable")]
        prefixes = hashes[first], windows[first], places[first]
    table = distinct(prefixes[0])
    shared = spark.sparkContext.broadcast((index, prefixes, table, _bits(table)))
    again = result_col in docs.columns
    schema = T.StructType([*docs.select(*[F.col(f"`{c}`") for c in keep], "__text").schema, T.StructField(result_col, FOUND)])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, prefixes, table, bits = shared.value
        lengths = distinct(np.minimum(index.lengths, SHINGLE)).tolist()
        for batch in batches:
            for part in row_slices(batch, len(keep)):
                words = hash_words(part.column(len(keep)), ALPHANUMERIC)
                at, window = _verified(words, index, prefixes, table, bits, lengths)
                earlier = part.column(len(keep) + 1).to_pylist() if again else None
                result = _result(words, index, at, window, earlier)
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep) + 1], result], schema.names)

    return docs.mapInArrow(search, schema)


def _verified(words: Words, index: Windows, prefixes: tuple, table: np.ndarray, bits: np.ndarray, lengths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """All occurrences: the index of the first word, and the window."""
    firsts, windows = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    ends = None
    for n in lengths:
        hashes, first = words.runs(n)
        hit = _lookup(table, bits, hashes)
        if not len(hit):
            continue
        low = np.searchsorted(prefixes[0], hashes[hit])
        many = np.searchsorted(prefixes[0], hashes[hit], "right") - low  # windows with this prefix
        which = np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        window, start = prefixes[1][which], np.repeat(first[hit], many) - prefixes[2][which]
        ends = np.repeat(words.offsets[1:], words.counts) if ends is None else ends
        begins = np.repeat(words.offsets[:-1], words.counts)
        at, length = np.repeat(first[hit], many), index.lengths[window]
        fits = (start >= begins[at]) & (start + length <= ends[at]) & (np.minimum(length, SHINGLE) == n)
        start, window, length = start[fits], window[fits], length[fits]
        for k in range(index.words.shape[1]):
            same = (k >= length) | (words.hashes[np.minimum(start + k, len(words.hashes) - 1)] == index.words[window, k])
            start, window, length = start[same], window[same], length[same]
        firsts.append(start)
        windows.append(window)
    return np.concatenate(firsts), np.concatenate(windows)


def _result(words: Words, index: Windows, at: np.ndarray, window: np.ndarray, earlier: list | None) -> pa.Array:
    n_rows, counts = len(words.counts), words.counts
    spans: list[list] = [[] for _ in range(n_rows)]
    items: list[set] = [set() for _ in range(n_rows)]
    for row, old in enumerate(earlier or ()):
        spans[row], items[row] = [list(x) for x in old["hit_spans"]], set(old["items"])
    row_of = np.searchsorted(words.offsets, at, "right") - 1
    order = np.lexsort((at, row_of))
    for row, first, w in zip(row_of[order].tolist(), (at - words.offsets[row_of])[order].tolist(), window[order].tolist(), strict=True):
        spans[row].append([first, first + int(index.lengths[w])])
        items[row].update(index.items[index.item_offsets[w] : index.item_offsets[w + 1]])
    return pa.array(
        [{"n_words": int(n), "hit_spans": _merged(s), "items": sorted(i)} for n, s, i in zip(counts, spans, items, strict=True)],
        _FOUND_ARROW,
    )


def _merged(spans: list[list[int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words, how many lie inside benchmark passages of ten words, and from which items."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, base_dir, "benchmark"), keep=["doc_id"])
    n_hit = F.aggregate("contamination.hit_spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.select(
        "doc_id", F.col("contamination.n_words").alias("n_words"), n_hit.alias("n_hit"),
        F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "contamination.items"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
