"""Align two tokenizers over a corpus: groups of tokens that cover the same bytes, and how often ids meet.

Both tokenizers cut the same bytes.  Where a token of each ends at the same byte, the text
can be cut into groups.  These shared cuts are found by divide and conquer: locate one near
the middle by bisection, then go on in both halves; a stretch without any stays whole.

How many documents link a pair of ids is counted over the corpus.  A batch of documents
sends each of its pairs once, however many documents have it, and gets the corpus-wide
count back, so neither texts nor single links move.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reliachem.llm.word_hashes import row_slices
from reliachem.llm.word_ids import Coded, WordIds, encode_joined, gather, in_a_row
from reliachem.session import new_work_dir, ship_package
from reliachem.sources.result_store import write_table
from reliachem.sources.tables import read_table

#: How byte-level BPE with its standard split cuts a text; no token crosses a cut.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Words with the spaces before them.
SPACED = regex.compile(r" +[^ ]*")
#: Every task has a worker of its own, so these bound an executor's memory: the words that
#: a tokenizer remembers, the text aligned at once, and how many such batches are read at once.
MOST_WORDS, BATCH_BYTES, GROUP_BATCHES = 250_000, 1 << 20, 8


class ByteTokenizer:
    """Encodes texts into ids whose bytes are known."""

    def __init__(self, encode: Callable[[list[str]], Coded], entries: list[bytes]):
        self.encode = encode
        self.lengths = np.array([len(x) for x in entries], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(entries), np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The joined bytes of tokens."""
        return gather(self.bytes, self.starts[ids], self.lengths[ids])


@lru_cache(maxsize=1)  # a worker keeps its words from task to task
def byte_level_tokenizer(content: bytes) -> ByteTokenizer:
    """A byte-level BPE tokenizer with the standard split; special tokens in texts are plain text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
    from tokenizers import Tokenizer

    about, tokenizer = json.loads(content), Tokenizer.from_str(content.decode())
    split = about.get("pre_tokenizer") or {}
    if split.get("type") != "ByteLevel" or not split.get("use_regex", True) or split.get("add_prefix_space") or about.get("normalizer"):
        raise ValueError("the tokenizer file doesn't describe byte-level BPE with its standard split")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True

    def encode(words: list[str]) -> Coded:
        """Words behind a space go together, as the tokenizer cuts before each space; the others go alone."""
        spaced = np.array([w[0] == " " and not w.isspace() for w in words], bool)
        order = np.concatenate([np.flatnonzero(spaced), np.flatnonzero(~spaced)])
        joined = encode_joined(tokenizer, [words[i] for i in np.flatnonzero(spaced)], "")
        alone = in_a_row(x.ids for x in tokenizer.encode_batch([words[i] for i in np.flatnonzero(~spaced)], add_special_tokens=False))
        ids, lengths = np.concatenate([joined[0], alone[0]]), np.concatenate([np.diff(joined[1]), np.diff(alone[1])])
        back = np.argsort(order)
        return gather(ids, (np.cumsum(lengths) - lengths)[back], lengths[back]), np.concatenate([[0], np.cumsum(lengths[back])])

    # Printable bytes are written as themselves, the others as the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable}
    letters |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in set(printable))}
    entries = [b""] * tokenizer.get_vocab_size()
    for entry, at in tokenizer.get_vocab(with_added_tokens=False).items():
        entries[at] = bytes(map(letters.__getitem__, entry))
    return ByteTokenizer(WordIds(SPLIT.findall, encode, MOST_WORDS), entries)


@lru_cache(maxsize=1)
def piece_tokenizer(content: bytes) -> ByteTokenizer:
    """A sentencepiece BPE tokenizer with byte fallback, for texts that already begin with their space."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    entries = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def encode(words: list[str]) -> Coded:
        """The model puts a space before each word that isn't empty, so take one off."""
        return in_a_row(ids or [model.piece_to_id("▁")] for ids in model.encode([w[1:] for w in words], num_threads=1))

    crossing = any(regex.search("[^▁]▁", p) for p in pieces)  # tokens that reach from word to word
    return ByteTokenizer(WordIds((lambda t: [t] if t else []) if crossing else SPACED.findall, encode, MOST_WORDS), entries)


def shared_cuts(a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Places in ``a``, from ``low`` to before ``high``, whose values are in ``b`` too; both ascend.

    All stretches go together, one level of halving after another.  Behind each stretch
    must come a shared value.
    """
    found = [np.empty(0, np.int64)]
    while len(low):
        middle = (low + high) // 2
        cut, left, at = np.full(len(low), -1), np.arange(len(low)), middle
        while len(left):  # from the middle on, go to the next end of the other side until both agree
            other = b[np.searchsorted(b, a[at])]
            same = other == a[at]
            cut[left[same]] = at[same]
            left, at = left[~same], np.searchsorted(a, other[~same])
            inside = at < high[left]
            left, at = left[inside], at[inside]
        hit = cut >= 0
        found.append(cut[hit])
        # Both halves, in order; nothing is left behind a middle from which no cut was found.
        low, high = np.stack([low, np.where(hit, cut + 1, high)], 1).ravel(), np.stack([middle, high], 1).ravel()
        low, high = low[low < high], high[low < high]
    return np.sort(np.concatenate(found))


def _write_groups(a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray, names: list[str]) -> list[str]:
    """Each token with the sign behind it, group by group: ``a1,a2|b1;a3|b2,b3;``."""
    n_a, n_b = np.diff(a_cuts, prepend=0), np.diff(b_cuts, prepend=0)
    order = np.empty(len(a) + len(b), np.int64)
    signed_a, signed_b = 3 * a, 3 * b
    signed_a[a_cuts - 1] += 1
    signed_b[b_cuts - 1] += 2
    order[np.arange(len(a)) + np.repeat(b_cuts - n_b, n_a)] = signed_a
    order[np.arange(len(b)) + np.repeat(a_cuts, n_b)] = signed_b
    return list(map(names.__getitem__, order.tolist()))


def align_batch(texts: list[str | None], first: ByteTokenizer, second: ByteTokenizer, names: list[str]) -> tuple[dict, dict]:
    """Align some texts: per text its counts and groups; and the links, by pairs of ids.

    ``names`` has every id three times, followed by ``,``, ``|`` and ``;``.
    """
    spaced = [f" {t}" if t else "" for t in texts]
    (a, a_at), (b, b_at) = first.encode(spaced), second.encode(spaced)
    raw = [t.encode() for t in spaced]
    want = np.frombuffer(b"".join(raw), np.uint8)
    ends = np.cumsum([0, *map(len, raw)])
    good = np.ones(len(texts), bool)
    for tokenizer, ids, at in ((first, a, a_at), (second, b, b_at)):
        spelled, cuts = tokenizer.spell(ids), np.concatenate([[0], np.cumsum(tokenizer.lengths[ids])])[at]
        if len(spelled) != len(want) or (spelled != want).any():
            good &= [np.array_equal(spelled[cuts[i] : cuts[i + 1]], want[ends[i] : ends[i + 1]]) for i in range(len(texts))]
    if not good.all():
        return align_batch([t if g else None for t, g in zip(texts, good, strict=True)], first, second, names)

    a_end, b_end = np.cumsum(first.lengths[a]), np.cumsum(second.lengths[b])
    filled = np.flatnonzero(ends[1:] > ends[:-1])
    cuts = shared_cuts(a_end, b_end, a_at[filled], a_at[filled + 1] - 1)
    a_cuts = np.sort(np.concatenate([cuts + 1, a_at[filled + 1]]))
    b_cuts = np.searchsorted(b_end, a_end[a_cuts - 1]) + 1 if len(a_cuts) else a_cuts
    signed = _write_groups(a, b, a_cuts, b_cuts, names)
    both = a_at + b_at
    per_text = {
        "n_a": np.diff(a_at), "n_b": np.diff(b_at), "n_groups": np.diff(np.searchsorted(a_cuts, a_at, "right")),
        "groups": ["".join(signed[x:y])[:-1] for x, y in zip(both.tolist(), both[1:].tolist(), strict=False)],
    }
    # Each stretch between two ends of either side is where one token of each overlap.
    a_ends, b_ends = np.zeros((2, len(want) + 1), bool)
    a_ends[a_end], b_ends[b_end] = True, True
    stops = np.flatnonzero(a_ends | b_ends)
    keys = a[np.cumsum(a_ends)[stops - 1]] << 32 | b[np.cumsum(b_ends)[stops - 1]]
    text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(stops, ends, "right")))
    pairs, pair = np.unique(keys, return_inverse=True)
    linked, times = np.unique(text * len(pairs) + pair, return_counts=True)
    text, pair = np.divmod(linked, max(1, len(pairs)))
    per_text["n_links"] = np.bincount(text, times, len(texts)).astype(np.int64)
    return per_text, {"pairs": pairs, "pair_texts": np.bincount(pair, minlength=len(pairs)), "text": text, "pair": pair, "times": times}


def _one(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column with one row."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))


def align_tokenizers(
    docs: DataFrame, byte_level_path: str, piece_path: str, *, id_col: str = "doc_id", text_col: str = "text", digest: bool = False,
) -> DataFrame:
    """Align a byte-level BPE tokenizer (A) with a sentencepiece BPE tokenizer (B) on every document.

    A reads the text behind a space, as B adds one itself.  Returns one row per row of
    ``docs``: ``id_col``; ``n_a`` and ``n_b`` tokens; ``n_groups``; ``n_links`` (pairs of
    overlapping tokens); ``groups``, such as ``a1,a2|b1;a3|b2,b3`` in decimal ids, or with
    ``digest`` the SHA-256 of this text, which is much smaller; ``n_best`` (links to the B
    id that most documents link with that A id, ties included); and ``count_sum`` (for
    each link, the number of documents in the corpus that have it).  Null and empty texts,
    and those that a tokenizer does not give back byte by byte, have no tokens.  Rows that
    repeat an id, or have none, are documents of their own.
    """
    spark = docs.sparkSession
    ship_package(spark)
    files = []
    for path in (byte_level_path, piece_path):
        with open(path, "rb") as file:
            files.append(file.read())
    shared = spark.sparkContext.broadcast(files)
    docs = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    kind = docs.schema["id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = byte_level_tokenizer(shared.value[0]), piece_tokenizer(shared.value[1])
        names = [f"{i}{sign}" for i in range(max(len(first.lengths), len(second.lengths))) for sign in ",|;"]
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in row_slices(batch, 1, BATCH_BYTES):
                rows, links = align_batch(part.column(1).to_pylist(), first, second, names)
                if digest:
                    rows["groups"] = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in rows["groups"]]
                fields = {"id": part.column(0)} | {k: pa.array(rows[k]) for k in ("n_a", "n_b", "n_groups", "n_links", "groups")}
                texts = pa.StructArray.from_arrays(list(fields.values()), list(fields))
                yield pa.RecordBatch.from_arrays([
                    pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), texts), _one(links["pairs"], pa.int64()),
                    *[_one(links[k], pa.int32()) for k in ("pair_texts", "text", "pair", "times")],
                ], ["batch", "texts", "pairs", "pair_texts", "text", "pair", "times"])
                number += 1

    fields = f"id: {kind}, n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups: string"
    aligned = docs.mapInArrow(
        align, f"batch long, texts array<struct<{fields}>>, pairs array<long>, pair_texts array<int>, text array<int>, pair array<int>, times array<int>")
    aligned = write_table(aligned, f"{new_work_dir(spark, 'alignment')}/batches", GROUP_BATCHES)

    sent = aligned.select("batch", "pair_texts", F.posexplode("pairs").alias("at", "key"))
    sent = sent.select("batch", "at", "key", F.get("pair_texts", "at").alias("n"))
    counts = sent.groupBy("key").agg(F.sum("n").alias("count"))
    of_one_id = Window.partitionBy(F.shiftright("key", 32))  # no more rows than B has ids
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(of_one_id))
    answers = sent.select("batch", "at", "key").join(counts, "key").select(F.col("batch").alias("to_batch"), "at", "count", "best")

    def finish(batch: pa.Table, answers: pa.Table) -> pa.Table:
        at = answers.column("at").to_numpy()
        count, best = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        count[at], best[at] = answers.column("count").to_numpy(), answers.column("best").to_numpy()
        text, pair, times = (pc.list_flatten(batch.column(c)).to_numpy() for c in ("text", "pair", "times"))
        texts = pc.list_flatten(batch.column("texts")).combine_chunks()
        sums = [np.zeros(len(texts), np.int64) for _ in range(2)]
        for total, values in zip(sums, (best, count), strict=True):
            np.add.at(total, text, times * values[pair])
        return pa.table([*texts.flatten(), *map(pa.array, sums)], names=[*(f.name for f in texts.type), "n_best", "count_sum"])

    done = aligned.drop("pairs", "pair_texts").groupBy("batch").cogroup(answers.groupBy("to_batch")).applyInArrow(
        finish, f"{fields.replace(':', '')}, n_best bigint, count_sum bigint")
    return done.select(F.col("id").alias(id_col), *done.columns[1:])


def aligned_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How two public tokenizers cut each document: groups, links, and how usual the links are."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokenizers(
        read_table(spark, base_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"), digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")
