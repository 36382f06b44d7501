"""Tokenizer alignment against a plain version that looks at every pair of tokens."""

import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from reliachem.llm.token_alignment import align_tokenizers, shared_cuts
from reliachem.llm.word_ids import WordIds, in_a_row
from reliachem.session import new_work_dir


def tokens(text: str, library, pieces) -> tuple[list, list]:
    """(id, begin, end) of both tokenizers' tokens, in bytes; none where the bytes aren't the text's."""
    letters = dict(zip((chr(c) for c in [*range(33, 127), *range(161, 173), *range(174, 256)]), [*range(33, 127), *range(161, 173), *range(174, 256)]))
    letters |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in letters.values())}
    a = [(i, bytes(letters[c] for c in library.id_to_token(i))) for i in library.encode(f" {text}", add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()) for i in pieces.encode(text) for p in [pieces.id_to_piece(i)]]
    if not text or any(b"".join(x for _, x in side) != f" {text}".encode() for side in (a, b)):
        return [], []
    return tuple([(i, sum(len(y) for _, y in side[:k]), sum(len(y) for _, y in side[: k + 1])) for k, (i, _) in enumerate(side)] for side in (a, b))


def test_alignment_matches_plain_version(spark):
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    library, pieces = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    library.encode_special_tokens = True
    texts = [
        None, "", " ", "the cat sat on the mat", "the cat sat on the mat", "The   antidisestablishmentarian\n\n\tsaid <|endoftext|> and <s>", "日本語 テキスト é é \U0001f600",
        "a ▁ b", "x" * 700, "\x00 nul", "don't 'stop' 12345 the cat", " lead and trail  "]
    rows = [*enumerate(texts), (3, "the mat again"), (None, "no id")]
    want, links, n_texts = [], [], Counter()
    for _, text in rows:
        a, b = tokens(text or "", library, pieces)
        linked = [(i, j) for i, s, e in a for j, t, f in b if max(s, t) < min(e, f)]
        links.append((a, b, linked))
        n_texts.update(set(linked))
    best = defaultdict(int)
    for (i, _), n in n_texts.items():
        best[i] = max(best[i], n)
    for (row, _), (a, b, linked) in zip(rows, links):
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = ["|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in (a, b)) for low, high in zip([0, *cuts], cuts)]
        want.append((row, len(a), len(b), len(groups), len(linked), ";".join(groups), sum(n_texts[x] == best[x[0]] for x in linked), sum(n_texts[x] for x in linked)))
    docs = spark.createDataFrame(rows, "doc_id int, text string").repartition(3)
    assert sorted(map(tuple, align_tokenizers(docs, *paths).collect()), key=str) == sorted(want, key=str)
    assert {len(r.groups) for r in align_tokenizers(docs, *paths, digest=True).collect()} == {0, 64}
    assert align_tokenizers(docs.limit(0), *paths).count() == 0


def test_shared_cuts_are_all_found():
    rng = np.random.default_rng(4)
    for share in (0.01, 0.3, 0.9):
        a, b = (np.append(np.flatnonzero(rng.random(5000) < share), 5000) for _ in range(2))
        found = shared_cuts(a, b, np.array([0]), np.array([len(a) - 1]))
        assert a[found].tolist() == np.intersect1d(a, b)[:-1].tolist()


def test_tasks_read_few_batches_at_once(spark):
    """Batches of links are large rows, and a task that reads a row group holds all of it."""
    folder, work = os.environ["TOKENIZER_DIR"], Path(new_work_dir(spark, "alignment").removeprefix("file:")).parent
    docs = spark.range(12).selectExpr("id AS doc_id", "repeat(concat(repeat('made up', 20), ' '), 7500) AS text").coalesce(1)
    before = {*work.glob("*")}
    assert align_tokenizers(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model", digest=True).count() == 12
    files = [pq.ParquetFile(f).metadata for run in {*work.glob("*")} - before for f in run.rglob("*.parquet")]
    groups = [m.row_group(i).num_rows for m in files for i in range(m.num_row_groups)]
    assert sum(groups) == 12 and max(groups) <= 8


def test_remembered_words_stay_bounded():
    """Texts without spaces are one long word each."""
    ids = WordIds(lambda t: [t], lambda words: in_a_row([ord(c) for c in w] for w in words), most=100)
    for i in range(50):
        text = f"{i:02}" * 200
        assert ids([text])[0].tolist() == [ord(c) for c in text]
        assert len(ids.ids) <= 800 + 400
