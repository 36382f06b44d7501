"""Sequence packing: an exact round trip, and few sequences."""

import os
import random

import numpy as np
import pytest

from reliachem.llm.packing import pack_documents, text_encoder
from reliachem.llm.packing_plan import fit_nonnegative, plan_sequences


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packed_ids_give_back_every_document(spark, tokenizer_path):
    from tokenizers import Tokenizer

    rng = random.Random(5)
    texts = [" ".join(rng.choice(["alpha", "beta", "Gamma's", "42", "é"]) for _ in range(rng.randint(1, 90))) for _ in range(300)]
    texts += [None, "", " \n", "x" * 500, "a b " * 400, texts[0], texts[0]]
    docs = spark.createDataFrame([*((i, t, 1) for i, t in enumerate(texts)), (None, "no id", 2)], "doc_id int, text string, length int")
    rows = pack_documents(docs.repartition(3), tokenizer_path, end_id=1, capacity=64).collect()

    library, parts, sequences = Tokenizer.from_file(tokenizer_path), {}, {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length <= 64
        parts.setdefault(r.doc_id, []).append((r.piece, r.start, ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in [*enumerate(texts), (None, "no id")]:
        got = sorted(parts[i])
        assert [p for p, _, _ in got] == list(range(len(got))) and all(start == 64 * p for p, start, _ in got)
        assert sum((ids for _, _, ids in got), []) == [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(len(ids) == 64 for _, _, ids in got[:-1])
    for placed in sequences.values():
        placed.sort()
        assert [at for at, _ in placed] == [sum(n for _, n in placed[:k]) for k in range(len(placed))] and sum(placed[-1]) <= 64
    assert len(sequences) <= 1.03 * sum(r.length for r in rows) / 64 + 1
    assert pack_documents(docs.limit(0), tokenizer_path, end_id=1).count() == 0


def test_word_by_word_encoding_is_the_library_s(tokenizer_path):
    from tokenizers import Tokenizer

    texts = ["a <|endoftext|> b", "İstanbul ΣΑΣ é é \x1c x\x85y 's ''s DON'T", "日本語 １２", "ﬁ \U0001f600 !!..", "", "́a"]
    library = Tokenizer.from_file(tokenizer_path)
    with open(tokenizer_path, "rb") as file:
        encode = text_encoder(file.read())
    for group in (texts, texts[1:]):
        ids, at = encode(group)
        assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [x.ids for x in library.encode_batch(group, add_special_tokens=False)]


def test_plans_need_hardly_more_sequences_than_tokens_do():
    rng = np.random.default_rng(1)
    for lengths, spare in ((rng.integers(1, 300, 20_000), 1.001), (rng.lognormal(6, 1, 20_000).astype(int).clip(1, 4096), 1.001), (rng.integers(800, 2600, 20_000), 1.01), ([5], 1), ([], 1)):
        counts = np.bincount(np.array(lengths, int), minlength=4097)
        slots, n = plan_sequences(counts, 4096)
        filled, used = np.zeros(n, int), np.zeros(4097, int)
        for length, rank, times, sequence, offset in slots:
            assert used[length] == rank and (filled[sequence : sequence + times] == offset).all()
            used[length] += times
            filled[sequence : sequence + times] += length
        assert (used == counts).all() and filled.max(initial=0) <= 4096 and n <= np.ceil(spare * np.sum(lengths) / 4096)


def test_fit_is_the_nearest_without_negative_parts():
    rng = np.random.default_rng(2)
    a, b = rng.random((12, 20)), rng.random(12) - 0.2
    x = fit_nonnegative(a, b)
    gain = a.T @ (b - a @ x)
    assert (x >= 0).all() and gain.max() < 1e-8 and np.abs(gain[x > 0]).max(initial=0) < 1e-8
