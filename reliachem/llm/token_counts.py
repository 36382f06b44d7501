"""Token counts behind a digest cache: each different text is encoded once, ever.

A cache row holds the digest of a text, the digest of the tokenizer that counted it,
and the count.  Documents are joined with the cache on both digests; the different
texts without a row are encoded, and their counts appended for the next run.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reliachem.llm.word_hashes import row_slices
from reliachem.session import new_work_dir, ship_package
from reliachem.sources.tables import read_table

CACHE_SCHEMA = "text_digest binary, tokenizer_digest string, n_tokens long"
#: Word counts that a task remembers; beyond it starts anew.
REMEMBERED = 1_000_000

#: How byte-level BPE with its standard split cuts a text; no token crosses a cut.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def token_counter(name: str, content: bytes) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of texts, without any that mark begin or end.

    ``name`` tells the library: ``.json`` is for tokenizers, ``.model`` for sentencepiece.
    """
    if name.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(x) for x in model.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
    from tokenizers import Tokenizer

    tokenizer, about = Tokenizer.from_str(content.decode()), json.loads(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def whole(texts: list[str]) -> list[int]:
        return [len(x) for x in tokenizer.encode_batch(texts, add_special_tokens=False)]

    split = about.get("pre_tokenizer") or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    if not plain or about.get("normalizer"):
        return whole
    added = [x["content"] for x in about.get("added_tokens", [])]
    known: dict[str, int] = {}

    def learn(new: list[str]) -> None:
        """Count new words.  Those that begin with a space are cut apart again, so they go many at a time."""
        spaced = [p for p in new if p[0] == " " and len(p) > 1 and not p.isspace()]
        for at in range(0, len(spaced), 1000):
            words = spaced[at : at + 1000]
            counts = np.bincount(tokenizer.encode("".join(words), add_special_tokens=False).word_ids)
            known.update(zip(words, counts.tolist() if len(counts) == len(words) else whole(words), strict=True))
        rest = [p for p in new if p not in known]
        known.update(zip(rest, whole(rest), strict=True))

    def by_word(texts: list[str]) -> list[int]:
        """Words repeat, so count each once.  Added tokens change the split around them: those texts go whole."""
        cut = [None if any(a in t for a in added) else SPLIT.findall(t) for t in texts]
        if len(known) > REMEMBERED:
            known.clear()
        learn(list({p for pieces in cut if pieces for p in pieces}.difference(known)))
        return [whole([t])[0] if pieces is None else sum(map(known.__getitem__, pieces)) for t, pieces in zip(texts, cut, strict=True)]

    return by_word


def read_cache(spark: SparkSession, cache_dir: str) -> DataFrame:
    """The cached counts; none where nothing has been written yet."""
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens of every document, encoding only texts that the cache lacks.

    Returns one row per row of ``docs``: ``id_col``, ``n_bytes`` (UTF-8) and
    ``n_tokens``.  A null text counts as empty.  New counts are appended to
    ``cache_dir``, which runs may share; two that overlap may both append a text,
    with the same count.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, "rb") as file:
        content = file.read()
    name, tokenizer_digest = os.path.basename(tokenizer_path), hashlib.sha256(content).hexdigest()
    shared = spark.sparkContext.broadcast(content)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(name, shared.value)
        for batch in batches:
            for part in row_slices(batch, 1):
                counts = pa.array(count(part.column(1).to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), counts], ["text_digest", "n_tokens"])

    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    digest = F.unhex(F.sha2(text, 256)).alias("text_digest")
    texts = docs.select(digest, text.alias("text"))

    def cached() -> DataFrame:
        found = read_cache(spark, cache_dir).where(F.col("tokenizer_digest") == tokenizer_digest)
        return found.groupBy("text_digest").agg(F.min("n_tokens").alias("n_tokens"))

    old = cached()
    misses = texts if old.isEmpty() else texts.join(old, "text_digest", "left_anti")
    new = misses.dropDuplicates(["text_digest"]).mapInArrow(encode, "text_digest binary, n_tokens long")
    new.select("text_digest", F.lit(tokenizer_digest).alias("tokenizer_digest"), "n_tokens").write.mode("append").parquet(cache_dir)
    rows = docs.select(F.col(f"`{id_col}`").alias(id_col), F.octet_length(text).cast("long").alias("n_bytes"), digest)
    return rows.join(cached(), "text_digest", "left").select(id_col, "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens per document, and whether they exceed a context of 512."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(read_table(spark, base_dir, "documents"), path, new_work_dir(spark, "token-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)
