"""Pack documents into training sequences by a plan made from their length histogram.

1. Encode every document, end it with a separator, and cut only those that exceed a
   sequence.
2. Count the pieces of each length; these counts, at most one per token of a sequence,
   are all that the plan needs (see ``packing_plan``).
3. Rank the pieces among those of their length.  The rank says where the plan puts one.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reliachem.llm.packing_plan import plan_sequences
from reliachem.llm.word_hashes import row_slices
from reliachem.llm.word_ids import Coded, WordIds, encode_joined, in_a_row
from reliachem.operators.ranking import bucketed_rank
from reliachem.session import new_work_dir, ship_package
from reliachem.sources.result_store import write_table
from reliachem.sources.tables import read_table

#: Parts that the pieces of one length are ranked in, side by side.
RANK_PARTS = 1024
#: Characters that Python takes for white space and the tokenizer doesn't.
SEPARATORS = re.compile("[\x1c-\x1f]")


@lru_cache(maxsize=1)  # a worker keeps its words from task to task
def text_encoder(content: bytes) -> Callable[[list[str]], Coded]:
    """Encode texts as the tokenizer file says, without tokens that mark begin or end.

    If the file splits words off
    by one pattern and drops the rest, words are encoded once each; texts that hold a
    special token go whole, as do all texts of other tokenizers.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
    from tokenizers import Tokenizer

    about = json.loads(content)
    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def whole(texts: list[str]) -> Coded:
        return in_a_row(x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False))

    steps = (about.get("pre_tokenizer") or {}).get("pretokenizers", [])
    normalizers = [x["type"] for x in (about.get("normalizer") or {}).get("normalizers", [])]
    apart = len(steps) == 2 and steps[0].get("behavior") == "Removed" and steps[0].get("invert") and "Regex" in steps[0]["pattern"]
    if not apart or steps[1].get("type") != "ByteLevel" or steps[1].get("use_regex", True) or normalizers != ["NFC", "Replace", "Lowercase"]:
        return whole
    pattern = regex.compile(steps[0]["pattern"]["Regex"])
    by_word = Tokenizer.from_str(json.dumps(about | {"normalizer": None, "added_tokens": []}))
    special = [x["content"] for x in about.get("added_tokens", [])]

    words = WordIds(pattern.findall, lambda new: encode_joined(by_word, new, " "))

    def cut(text: str) -> list[str]:
        """Runs between white space, as the file wants them written; no word crosses it."""
        plain = text.isascii() or unicodedata.is_normalized("NFC", text) and "Σ" not in text  # whose lower case depends on its place
        text = text.lower() if plain else tokenizer.normalizer.normalize_str(text)
        return text.split() if not SEPARATORS.search(text) else text.split(" ")

    runs = WordIds(cut, words)

    def encode(texts: list[str]) -> Coded:
        if any(s in t for t in texts for s in special):
            parts = [whole([t]) if any(s in t for s in special) else runs([t]) for t in texts]
            return np.concatenate([ids for ids, _ in parts]), np.cumsum([0, *(len(ids) for ids, _ in parts)])
        return runs(texts)

    return encode


def encode_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Ids of each row of (``id``, ``text``), in pieces that fit a sequence."""
    ship_package(docs.sparkSession)
    with open(tokenizer_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(shared.value)
        for batch in batches:
            for part in row_slices(batch, 1):
                ids, offsets = encode(part.column(1).to_pylist())
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
                sizes = np.diff(offsets) + 1
                n_pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(part)), n_pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
                length = np.minimum(sizes[row] - piece * capacity, capacity)
                data = pa.py_buffer(ids.tobytes())
                bounds = pa.py_buffer((4 * np.concatenate([[0], np.cumsum(length)])).astype(np.int64).tobytes())
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(piece * capacity), pa.array(length),
                    pa.Array.from_buffers(pa.large_binary(), len(row), [None, bounds, data]).cast(pa.binary()),
                ], ["id", "piece", "start", "length", "ids"])

    return docs.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids binary")


def pack_documents(
    docs: DataFrame, tokenizer_path: str, *, end_id: int, capacity: int = 4096, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Pack the token ids of all documents into few sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``id_col``, ``piece`` (from 0), ``start`` (the document's
    ids before it), ``length``, ``ids`` (little-endian, 32 bits each), ``sequence_id``
    (from 0) and ``offset`` (its place there).  Sequences have no gaps inside.  Every
    document ends with ``end_id``, so a null or empty text is a piece of one token.  Only
    documents longer than a sequence are cut.  Rows that repeat an id, or have none, are
    documents of their own.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    work = new_work_dir(spark, "packing")
    pieces = write_table(encode_pieces(texts, tokenizer_path, capacity, end_id), f"{work}/pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    slots, _ = plan_sequences(counts, capacity)
    slots = slots[np.lexsort((slots[:, 1], slots[:, 0]))]
    plan = spark.sparkContext.broadcast(slots)  # its size follows the capacity, not the documents

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at, slots = np.empty(len(length), np.int64), plan.value
        for n in length.unique():
            a, b = np.searchsorted(slots[:, 0], [n, n + 1])
            same = (length == n).to_numpy()
            at[same] = a + np.searchsorted(slots[a:b, 1], rank[same], "right") - 1
        return pd.DataFrame({"sequence_id": slots[at, 3] + rank - slots[at, 1], "offset": slots[at, 4]})

    part = F.pmod(F.xxhash64("id", "piece", F.crc32("ids")), F.lit(RANK_PARTS))
    ranked = bucketed_rank(pieces.withColumn("part", part), ["length"], ["part", "id", "piece", "ids"], F.col("part"))
    placed = ranked.withColumn("place", place("length", "rank"))
    return placed.select(F.col("id").alias(id_col), "piece", "start", "length", "ids", "place.sequence_id", "place.offset")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 4,096 tokens, with a checksum of its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(read_table(spark, base_dir, "documents"), path, end_id=1)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
