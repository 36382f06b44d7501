"""Page text and archive audits on small made-up pages."""

import random
import time

from reliachem.llm.page_text import extract_text, fit_page_model
from reliachem.llm.page_trees import read_page
from reliachem.llm.warc_fixity import audit_replicas

SENTENCES = ["The river runs past the old mill.", "Nobody had seen the boat since spring.", "Rain fell on the hills all night long."]


def test_article_without_its_surroundings(spark):
    rng = random.Random(3)
    say = lambda: " ".join(rng.choice(SENTENCES) for _ in range(4))
    first, second = say(), say()
    page = (
        f"<html><head><title>t</title><script>var a='<p>';</script></head><body><nav><ul><li><a href=/>Home</a></li><li><a href=/b>More</a></li></ul></nav>"
        f"<article><h1>A &amp; B</h1><p>{first}<br><p><b>{second}</b></p></article><div id=comments class=comments><div class=comment><p>Nice.</p></div></div>"
        f"<footer>&copy; site</footer></body></html>")
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<nav><a href=/>x</a></nav>")], "page_id int, html string")
    texts = {r.page_id: r.text for r in extract_text(rows, fit_page_model(SENTENCES, pages=250)).collect()}
    assert texts == {1: f"A & B\n\n{first}\n\n{second}", 2: "", 3: "", 4: ""}


def test_audit_finds_each_damaged_record(spark):
    rows = [(f"a{k % 3}", 5_000_000 * (k // 3), f"record {k}") for k in range(60)]
    bad = [*rows[1:10], ("a1", 15_000_000, "changed"), *rows[11:], ("a9", 7, "new"), (None, 1, "x"), ("a0", None, "x")]
    table = lambda r: spark.createDataFrame(r, "archive string, offset long, record string")
    found = {(r.archive, r.offset, r.fault) for r in audit_replicas(table(rows), table(bad)).collect()}
    assert found == {("a0", 0, "missing"), ("a1", 15_000_000, "changed"), ("a9", 7, "extra")}
    assert audit_replicas(table(rows), table(rows[::-1])).count() == 0
    assert audit_replicas(table([]), table([])).count() == 0


def test_end_tags_without_a_start_take_linear_time():
    started = time.monotonic()
    root = read_page("<b>" * 20_000 + "</i>" * 100_000 + "text")
    assert time.monotonic() - started < 10
    for _ in range(20_000):
        root = root.parts[-1]
    assert root.tag == "b" and root.parts == ["text"]
