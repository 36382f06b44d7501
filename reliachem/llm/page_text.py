"""Main text of web pages: boosted trees over DOM nodes, decoded along the hierarchy.

The trees give each node the odds of being part of the article.  They are fitted on
layouts composed from a bounded sample of the pages' own sentences: articles between
and around menus, notices, adverts, forms and reader comments, in the tags and with the
attribute words that sites use for them.

Nodes aren't decided one by one.  On the way down a page goes from outside the article
to inside, and from there at most to something left out; nothing below a node that was
left out comes back.  The best assignment under this rule is found exactly.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from html import escape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reliachem.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from reliachem.llm.page_trees import Node, block_texts, node_features, read_page, walk
from reliachem.llm.word_hashes import row_slices
from reliachem.session import ship_package
from reliachem.sources.tables import read_table

OUTSIDE, INSIDE, LEFT_OUT = range(3)
#: Log-odds price of entering the article, and of leaving a part of it out.
ENTER, LEAVE = 4.0, 1.0

# Attribute words that sites give to the parts of a page.
ARTICLE = "content post entry article story body text main blog news page prose markdown".split()
MENU = "nav menu navbar breadcrumb breadcrumbs toc pagination tabs links".split()
HEADER = "header masthead top topbar branding logo site hero".split()
FOOTER = "footer bottom colophon copyright legal imprint credits".split()
SIDEBAR = "sidebar aside widget related recommended trending popular more rail secondary teaser".split()
NOTICE = "cookie notice consent banner gdpr alert popup modal overlay paywall disclaimer".split()
ADVERT = "ad ads advert advertisement sponsor sponsored promo promotion adsense commercial".split()
FORM = "newsletter subscribe search login signup form contact feedback".split()
COMMENTS = "comments comment discussion replies reply respond disqus thread reactions".split()
SHARE = "share social sharing follow buttons meta tags author byline".split()


def _attributes(rng: random.Random, words: list[str], always: bool) -> str:
    if not always and rng.random() < 0.4:
        return ""
    chosen = "-".join(rng.sample(words, rng.choice((1, 1, 2))))
    return f' {rng.choice(("class", "class", "id"))}="{chosen}"'


def _boilerplate(rng: random.Random, say) -> str:
    """One part of a page that isn't the article."""
    links = lambda n: "".join(f'<li><a href="#">{say(1, 3)}</a></li>' for _ in range(n))
    prose = lambda n: "".join(f"<p>{say(4, 50)}</p>" for _ in range(n))
    kind = rng.randrange(9)
    if kind == 0:
        tag, words, inside = rng.choice(("nav", "div", "ul")), MENU, links(rng.randint(2, 12))
    elif kind == 1:
        tag, words, inside = rng.choice(("header", "div")), HEADER, f"<a href='/'>{say(1, 4)}</a>" + f"<p>{say(2, 8)}</p>" * rng.randint(0, 1)
    elif kind == 2:
        tag, words, inside = rng.choice(("footer", "div")), FOOTER, f"&copy; {say(2, 20)}" + links(rng.randint(0, 5))
    elif kind == 3:
        tag, words, inside = rng.choice(("aside", "div", "section")), SIDEBAR, f"<h3>{say(1, 4)}</h3>" + rng.choice((links(4), prose(2)))
    elif kind == 4:
        tag, words, inside = rng.choice(("div", "section", "aside")), NOTICE, rng.choice((say(5, 40), prose(1))) + "<button>OK</button>"
    elif kind == 5:
        tag, words, inside = rng.choice(("div", "aside", "section")), ADVERT, rng.choice((say(3, 40), prose(1), f"<a href='#'>{say(3, 12)}</a>"))
    elif kind == 6:
        tag, words, inside = "form", FORM, f"<label>{say(1, 5)}</label><input name=q><p>{say(3, 15)}</p><button>{say(1, 2)}</button>"
    elif kind == 7:
        one = lambda: f'<div class="comment"><b>{say(1, 2)}</b><p>{say(3, 60)}</p></div>' if rng.random() < 0.6 else f"<li><p>{say(3, 60)}</p></li>"
        tag, words, inside = rng.choice(("div", "section", "ol")), COMMENTS, f"<h3>{say(1, 3)}</h3>" + "".join(one() for _ in range(rng.randint(1, 6)))
    else:
        tag, words, inside = "div", SHARE, f"<a href='#'>{say(1, 1)}</a> " * rng.randint(2, 5)
    own = tag in ("nav", "aside", "form", "footer", "header")
    return f"<{tag}{_attributes(rng, words, not own)} data-part=0>{inside}</{tag}>"


def compose_page(rng: random.Random, sentences: list[str]) -> str:
    """A page of a made-up layout; ``data-part`` marks where the article begins (1) and what isn't part of it (0)."""
    words = lambda: rng.choice(sentences).split()

    def say(least: int, most: int) -> str:
        n, found = rng.randint(least, most), []
        while len(found) < n:
            found += words() or ["a"]
        return escape(" ".join(found[:n]))

    blocks = [f"<h1>{say(3, 12)}</h1>"] * (rng.random() < 0.8)
    for _ in range(rng.choice((1, 2, 4, 8, 15))):
        inner = rng.choice(("{}", "{}", "{}", "<b>{}</b>", "{} <a href='#'>link</a>"))
        blocks.append(rng.choice((
            *["<p>" + inner.format(say(1, 120)) + "</p>"] * 8, f"<h2>{say(1, 8)}</h2>", f"<blockquote><p>{say(5, 40)}</p></blockquote>",
            "<ul>" + "".join(f"<li>{say(2, 25)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>", f"<div>{say(5, 80)}</div>", f"<pre>{say(3, 30)}</pre>",
            f"<table><tr><td>{say(1, 5)}</td><td>{say(1, 5)}</td></tr></table>")))
    for _ in range(rng.choice((0, 0, 1, 2))):
        blocks.insert(rng.randint(0, len(blocks)), _boilerplate(rng, say))
    tag = rng.choice(("article", "article", "main", "div", "section", "div"))
    page = f"<{tag}{_attributes(rng, ARTICLE, tag in ('div', 'section'))} data-part=1>{''.join(blocks)}</{tag}>"
    around = lambda: "".join(_boilerplate(rng, say) for _ in range(rng.choice((0, 1, 2, 3))))
    for _ in range(rng.choice((0, 0, 1, 2))):
        page = f"<div{_attributes(rng, ['wrap', 'container', 'row', 'layout', 'page', 'main'], True)}>{around()}{page}{around()}</div>"
    return f"<html><body>{around()}{page}{around()}</body></html>"


def fit_page_model(sentences: list[str], *, pages: int = 500, seed: int = 5) -> BoostedTrees:
    """Fit the node model on made-up layouts of the given sentences."""
    rng, rows, labels = random.Random(seed), [], []
    for _ in range(pages):
        order = walk(read_page(compose_page(rng, sentences), marks := {}))
        part: dict[int, int] = {}
        for node in order:
            part[id(node)] = marks.get(id(node), part.get(id(node.parent), 0))
        rows.append(node_features(order))
        labels += [part[id(node)] for node in order]
    return fit_boosted_trees(np.concatenate(rows), np.array(labels, float))


def decode(order: list[Node], margins: np.ndarray) -> list[int]:
    """The likeliest state of each node when states only rise on the way down."""
    inside = -np.logaddexp(0, -margins)
    outside = -np.logaddexp(0, margins)
    value = np.stack([outside, inside, outside], axis=1).tolist()
    price = ((0.0, ENTER, None), (None, 0.0, LEAVE), (None, None, 0.0))
    steps = lambda v, s: max((v[t] - p, -t) for t, p in enumerate(price[s]) if p is not None)
    for node in reversed(order[1:]):
        above = value[node.parent.index]
        for state in range(3):
            above[state] += steps(value[node.index], state)[0]
    states = [OUTSIDE if value[0][OUTSIDE] >= value[0][INSIDE] - ENTER else INSIDE]
    for node in order[1:]:
        states.append(-steps(value[node.index], states[node.parent.index])[1])
    return states


def article_blocks(order: list[Node], states: list[int]) -> list[str]:
    """Texts of the article's blocks in page order."""
    found: list[str] = []
    stack: list[tuple[Node, str]] = [(order[0], "")]
    while stack:
        node, text = stack.pop()
        if text:
            if states[node.index] == INSIDE:
                found.append(text)
        elif hasattr(node, "index"):
            stack += reversed(block_texts(node))
    return found


def extract_text(pages: DataFrame, model: BoostedTrees, *, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add the main text of each page, its blocks joined by empty lines; a column of that name is replaced.

    A null or empty page, and one without an article, gives an empty text.
    """
    ship_package(pages.sparkSession)
    keep = [c for c in pages.columns if c not in (html_col, text_col)]
    shared = pages.sparkSession.sparkContext.broadcast(model)
    rows = pages.select(*[F.col(f"`{c}`") for c in keep], F.coalesce(F.col(f"`{html_col}`").cast("string"), F.lit("")).alias("__html"))
    schema = rows.drop("__html").withColumn(text_col, F.lit("")).schema

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, len(keep)):
                trees = [walk(read_page(html)) for html in part.column(len(keep)).to_pylist()]
                margins = np.split(shared.value.margins(np.concatenate([node_features(t) for t in trees])), np.cumsum([len(t) for t in trees])[:-1])
                texts = ["\n\n".join(article_blocks(t, decode(t, m))) for t, m in zip(trees, margins, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], schema.names)

    return rows.mapInArrow(read, schema)


def sample_sentences(pages: DataFrame, html_col: str = "html", most: int = 200, most_chars: int = 20_000) -> list[str]:
    """Text between tags from at most so many pages, those of the lowest hashes, and so many characters of each.

    Most pages are left out before they are ordered, so that what reaches the driver
    doesn't grow with the number of partitions.
    """
    low = (1 << 64) * min(1.0, 4 * most / max(1, pages.count())) - (1 << 63)
    order = F.xxhash64(html_col)
    text = F.regexp_replace(F.substring(html_col, 1, most_chars), r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", "\n")
    chosen = pages.where(F.col(html_col).isNotNull() & (order.cast("double") <= low)).select(order.alias("order"), text.alias("text"))
    rows = chosen.orderBy("order").limit(most).collect()
    found = [line.strip() for r in rows for line in r.text.split("\n")]
    return [x for x in found if x] or ["text"]


def page_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article of every page."""
    pages = read_table(spark, base_dir, "pages")
    texts = extract_text(pages.select("page_id", "url", "html"), fit_page_model(sample_sentences(pages)))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
