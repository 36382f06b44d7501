"""Find credentials in texts, linking the parts of those that come in several.

Some strings are secrets by themselves: values assigned to a secret's name, cloud access
identifiers, long runs of hex digits.  Others mean something only together: an account
name, an opaque value, an endpoint.  Each identifier and secret opens an interval around
itself, cut off at the ends of its scope (a run of lines without a blank one).  A weak
part is reported when intervals of the parts that complement it reach it.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reliachem.llm.word_hashes import row_slices
from reliachem.session import ship_package
from reliachem.sources.tables import read_table

Span = tuple[str, int, int]

#: Kinds that stand alone, then those that need others, in the order in which equal starts are listed.
KINDS = ["assign", "access", "hex", "account", "opaque", "endpoint"]
NAMES = ("password", "passwd", "secret", "token", "api")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
ACCOUNT = re.compile(r"""(?ai:(?<![a-z0-9])(?:client_?id|user_?name|user|login|account|key_?id))["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]{3,})""")
OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")
MIXED = [re.compile(x) for x in ("[a-z]", "[A-Z]", "[0-9]")]
ENDPOINT = re.compile(r"""(?ai:\b(?:https?|ftps?|ssh|amqps?|postgres(?:ql)?|mysql|mongodb|redis|s3))://[^\s"'<>]+""")
BLANK = re.compile(r"\n[ \t\r]*\n")


def plain_secrets(text: str) -> list[Span]:
    """Strings that are secrets by themselves."""
    found = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def _reaches(part: Span, starts: list[int], ends: list[int], scope: tuple[int, int], reach: int) -> bool:
    """Whether the interval of any other span reaches the part within its scope, given their sorted starts and ends.

    Spans that overlap the part don't count.  No span crosses the end of a scope.
    """
    before = bisect_left(ends, max(scope[0] + 1, part[1] - reach))
    after = bisect_left(starts, part[2])
    return before < bisect_right(ends, part[1]) or after < bisect_right(starts, min(scope[1], part[2] + reach))


def linked_parts(text: str, plain: list[Span], reach: int) -> list[Span]:
    """Weak parts with their complement close by: accounts with a secret, opaque values with an identifier, endpoints with both."""
    accounts = [("account", *m.span()) for m in ACCOUNT.finditer(text)]
    identifiers = [*accounts, *(s for s in plain if s[0] == "access")]
    if not identifiers:
        return []
    covered = sorted(plain, key=lambda s: s[1])
    ends = [s[1] for s in covered]

    def is_new(span: Span) -> bool:
        at = bisect_right(ends, span[1]) - 1
        return not (at >= 0 and covered[at][2] > span[1]) and not (at + 1 < len(ends) and ends[at + 1] < span[2])

    mixed = (m for m in OPAQUE.finditer(text) if all(kind.search(m[0]) for kind in MIXED))
    opaque = [s for s in (("opaque", *m.span()) for m in mixed) if is_new(s)]
    secrets = [*opaque, *(s for s in plain if s[0] != "access")]
    if not secrets:
        return []
    blanks = [0, *(m.start() for m in BLANK.finditer(text)), len(text)]
    of_identifiers, of_secrets = ([sorted(s[k] for s in spans) for k in (1, 2)] for spans in (identifiers, secrets))
    found = []
    for part in [*accounts, *opaque, *(("endpoint", *m.span()) for m in ENDPOINT.finditer(text))]:
        at = bisect_right(blanks, part[1])
        scope = blanks[at - 1], blanks[min(at, len(blanks) - 1)]
        needs = [] if part[0] == "opaque" else [of_secrets]
        needs += [] if part[0] == "account" else [of_identifiers]
        if all(_reaches(part, *need, scope, reach) for need in needs):
            found.append(part)
    return found


def find_credentials(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", reach: int = 200) -> DataFrame:
    """Find the spans of credentials in every text.

    Returns one row per row of ``docs``: ``id_col`` and ``spans``, an array of ``kind``,
    ``start`` and ``end`` (code points, end exclusive) by start, then in the order of
    ``KINDS``.  Weak parts count when their complement is at most ``reach`` characters
    away in the same scope, from the end of one to the start of the other.  Null and empty texts have no spans.
    """
    ship_package(docs.sparkSession)
    order = {kind: i for i, kind in enumerate(KINDS)}
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def spans(text: str | None) -> list[dict]:
        plain = plain_secrets(text or "")
        found = plain + linked_parts(text or "", plain, reach)
        return [{"kind": k, "start": a, "end": z} for k, a, z in sorted(found, key=lambda s: (s[1], order[s[0]]))]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, 1):
                found = pa.array([spans(t) for t in part.column(1).to_pylist()], kind)
                yield pa.RecordBatch.from_arrays([part.column(0), found], [id_col, "spans"])

    rows = docs.select(F.col(f"`{id_col}`").alias(id_col), F.col(f"`{text_col}`").cast("string").alias("text"))
    schema = f"`{id_col}` {rows.schema[0].dataType.simpleString()}, spans array<struct<kind:string,start:bigint,end:bigint>>"
    return rows.mapInArrow(scan, schema)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_credentials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials per document: counts of the plain kinds, their digest, and all spans."""
    found = find_credentials(read_table(spark, base_dir, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS[:3]]
    plain = F.filter("spans", lambda s: s["kind"].isin(KINDS[:3]))
    return found.select("doc_id", *counts, F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
