"""Operators over documents against plain Python versions, on small rows with odd ones among them."""

import os
import random
import re
from collections import Counter, defaultdict

import pytest

from reliachem.llm.credentials import find_credentials
from reliachem.llm.decontaminate import find_contamination
from reliachem.llm.jaccard_join import near_duplicate_groups
from reliachem.llm.mixing import mix_sources, repeat_documents, repeating_weights
from reliachem.llm.quality_vote import fit_voters, score_documents
from reliachem.llm.shard_order import deal_into_shards
from reliachem.llm.simhash import count_near, edited_documents, fingerprints, near_fingerprints
from reliachem.llm.token_counts import count_tokens, read_cache, token_counter

SCHEMA = "doc_id long, text string, source string, size string, shingles int"


def made_up_rows() -> list[tuple]:
    """Invented texts: near copies, exact copies, a shared passage, nulls, blanks, repeated rows and one long text."""
    rng = random.Random(4)
    words = [f"w{k}" for k in range(400)]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, texts = say(50), []
    for _ in range(12):
        base = say(rng.randint(20, 300)).split()
        texts += [" ".join(base), " ".join(base).upper()]
        for _ in range(4):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
    texts += [f"{say(60)} {passage} {say(60)}" for _ in range(30)]
    texts += [None, None, "", " \n\t ", "one", "one", "one two", "é É ß", say(30_000)]
    rows = [(i, t, rng.choice(["a", "b", None]), "x", 1) for i, t in enumerate(texts)]
    return [*rows, rows[0], rows[0], (None, texts[0], "a", None, None), (None, "alone here", "c", None, None), (3, "same id, other text", "a", "", 0)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3)


def test_near_duplicates_match_all_pairs(docs):
    rows = [(r.doc_id, re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))) for r in docs.collect()]
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for _, w in rows]
    group = list(range(len(rows)))
    links = Counter()
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                links.update((i, j))
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = [(r[0], len(s), least[g], links[i]) for i, (r, s, g) in enumerate(zip(rows, sets, group))]
    assert sorted(map(tuple, near_duplicate_groups(docs).collect()), key=str) == sorted(want, key=str)


def test_near_duplicates_of_no_rows(docs):
    assert near_duplicate_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block_windows", [1_000, 40])
def test_contamination_matches_window_search(spark, docs, block_windows):
    texts = [r.text for r in docs.collect() if r.text and len(r.text) > 100]
    items = [("i1", " ".join(texts[0].split()[3:25])), ("i2", " ".join(texts[5].split()[:12])), ("i3", "one two"), ("i4", ""), (None, texts[1]), (None, "alone here"), ("i5", None), ("i1", texts[0])]
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {(n, tuple(w[k : k + 10])) for n, t in items for w in [cut(t)] if w for k in range(max(1, len(w) - 9))}
    want = []
    for r in docs.collect():
        words, hit, names = cut(r.text), set(), set()
        for name, window in windows:
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    names.add(name)
        want.append((r.doc_id, len(words), len(hit), sorted(names - {None})))
    found = find_contamination(docs, spark.createDataFrame(items, "item_id string, text string"), keep=["doc_id"], block_windows=block_windows)
    got = [(r.doc_id, c.n_words, sum(b - a for a, b in c.hit_spans), c["items"]) for r in found.collect() for c in [r.contamination]]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert any(n_hit and not names for _, _, n_hit, names in got)  # passages of the item without a name


def test_shards_are_even_and_repeatable(docs):
    first, again = (sorted(map(tuple, deal_into_shards(d, 7).collect()), key=str) for d in (docs, docs.repartition(5)))
    assert first == again
    slots = defaultdict(list)
    for *_, shard, slot in first:
        slots[shard].append(slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(slots) == 7 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert deal_into_shards(docs.limit(0), 7).count() == 0


def test_shards_hold_the_whole_documents(docs):
    dealt = deal_into_shards(docs, 7)
    assert dealt.columns == [*docs.columns, "shard", "slot"]
    assert Counter(map(tuple, dealt.select(docs.columns).collect())) == Counter(map(tuple, docs.collect()))


@pytest.mark.parametrize("seed", range(6))
def test_mix_passes_over_a_long_text(spark, seed):
    rows = [(0, "w " * 4000, "a"), *((i, "w " * 10, "a") for i in range(1, 601)), (700, "w " * 5000, "b")]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id int, text string, source string"), repeating_weights([13, 2]), 1.0, seed=seed)
    taken = Counter()
    for r in mixed.collect():
        taken[r.target] += r["size"] * r.copies
    assert taken[13_000.0] == 13_000 and len(mixed.collect()) == len(rows)


def test_mix_meets_targets(docs):
    mixed = mix_sources(docs, repeating_weights([3, 1, 2]), 1.5)
    rows, taken = mixed.collect(), Counter()
    assert len(rows) == docs.count() and all(r.copies <= 2 for r in rows)
    for r in rows:
        taken[r.target, r.source_size] += r["size"] * r.copies
    # A source with one text of 30,000 words among few others takes all others twice; that is the nearest it can get.
    near = {target: abs(words - target) <= 0.05 * target or words == 2 * size - 30_000 for (target, size), words in taken.items()}
    assert len(taken) == 4 and all(near.values())
    assert repeat_documents(docs, mixed).columns == docs.columns
    assert mix_sources(docs.limit(0), repeating_weights([1]), 1.5).count() == 0


def test_token_cache_counts_as_the_library_and_encodes_once(spark, docs, out_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    odd = ["a  <|endoftext|>b", " x\n\n y ", "it's 12\x1c ²", ""]
    with open(path, "rb") as file:
        assert token_counter(path, file.read())(odd) == [len(library.encode(t, add_special_tokens=False)) for t in odd]
    want = sorted(((r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or "", add_special_tokens=False))) for r in docs.collect()), key=str)
    for _ in range(2):
        assert sorted(map(tuple, count_tokens(docs, path, f"{out_dir}/cache").collect()), key=str) == want
        assert read_cache(spark, f"{out_dir}/cache").count() == docs.fillna("", "text").select("text").distinct().count()


def test_fingerprint_search_finds_all_within_radius(spark):
    rng = random.Random(1)
    signed = lambda x: x - (1 << 64) * (x >> 63)
    bases = [rng.getrandbits(64) for _ in range(20)]
    bits = {b ^ sum(1 << k for k in rng.sample(range(64), rng.randint(0, 5))) for b in bases for _ in range(8)}
    table = spark.createDataFrame([(signed(b),) for b in bits] + [(None,)], "bits long")
    want = {(signed(a), signed(b)) for a in bits for b in bits if 0 < (a ^ b).bit_count() <= 3}
    got = [(r.query_bits, r.bits) for r in near_fingerprints(table, table, 3).collect()]
    assert len(got) == len(want) and set(got) == want


def test_near_documents_are_counted_across_the_corpus(spark, sf_tiny):
    table = spark.createDataFrame([(b,) for b in (0, 0, 1, 7, 15, -1, None)], "bits long")
    assert {r.bits: r.n_near for r in count_near(table, 3).collect()} == {0: 3, 1: 4, 7: 4, 15: 2, -1: 0}
    rows = edited_documents(spark, sf_tiny).collect()
    bits = [int(r.fingerprint, 16) for r in rows]
    assert [r.n_near for r in rows] == [sum((a ^ b).bit_count() <= 3 for b in bits) - 1 for a in bits]
    assert any(r.n_near for r in rows)


def test_equal_texts_have_equal_fingerprints(spark):
    rows = [(1, "a b c d"), (2, "a b  c d"), (3, ""), (4, None), (5, "other words here")]
    bits = {r.id: r.bits for r in fingerprints(spark.createDataFrame(rows, "id int, text string"), ["id"]).collect()}
    assert bits[1] == bits[2] != bits[5] and bits[3] == bits[4] == 0


def test_weak_credentials_need_their_complement(spark):
    # Made-up credentials for this test.
    value = "Zx81hQmP0aLr7vTq2WnE4sYd"
    rows = [(1, f"user: robot\nkey {value}\nhttps://db.example.com/x"), (2, f"key {value}"), (3, f"user: robot\n\n{value}"), (4, None), (5, 'TOKEN = "abcdef1"')]
    found = {r.doc_id: [s.kind for s in r.spans] for r in find_credentials(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert found == {1: ["account", "opaque", "endpoint"], 2: [], 3: [], 4: [], 5: ["assign"]}


def test_weak_credentials_reach_past_long_secrets_and_name_prefixes(spark):
    # Made-up credentials for this test.
    value, long = "Zx81hQmP0aLr7vTq2WnE4sYd", "aB3" * 100
    rows = [
        (1, f"token={long}\nclient_id=robot"), (2, f"OAUTH_CLIENT_ID=robot\nkey {value}"), (3, f"token={long}{' x' * 101}\nclient_id=robot"),
        (4, f"token={long}\n\nclient_id=robot"), (5, f"superuser=robot\nkey {value}"), (6, f"DB_USER=robot\nDB_PASSWORD=abcdef1\nhttps://db.example.com/x")]
    found = {r.doc_id: [s.kind for s in r.spans] for r in find_credentials(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert found == {1: ["assign", "account"], 2: ["account", "opaque"], 3: ["assign"], 4: ["assign"], 5: [], 6: ["account", "assign", "endpoint"]}


def test_credentials_in_long_unbroken_texts(spark):
    # Made-up credentials for this test: opaque values need all kinds of characters themselves, not just near them.
    rows = [(1, f"user: robot {'g' * 24}.X1"), (2, f"user: robot {'gX1' * 8}.x"), (3, "user: robot " + "aB3." * 2_500_000)]
    found = {r.doc_id: [s.kind for s in r.spans] for r in find_credentials(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert found == {1: [], 2: ["account", "opaque"], 3: []}


def test_quality_votes_separate_held_out_texts(spark):
    rng = random.Random(2)
    say = lambda good: " ".join(f"{rng.choice(['the', 'of', 'and', 'word'])}{'' if good else rng.choice(['***', '%%%'])}" for _ in range(40))
    rows = [(say(k % 2), float(k % 2)) for k in range(200)]
    voters = fit_voters(spark.createDataFrame(rows, "text string, label double"), axes=8)
    tests = spark.createDataFrame([(1, say(1)), (0, say(0)), (None, None), (None, "")], "good int, text string")
    scores = [(r.good, r.score) for r in score_documents(tests, voters).collect()]
    assert all(0 <= s <= 1 for _, s in scores) and all((s > 0.5) == g for g, s in scores if g is not None)
    assert scores[2][1] == scores[3][1]
