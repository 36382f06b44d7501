"""Bulk ingest of spreadsheet workbooks (.xlsx): first sheet, cell values only.

Spark has no spreadsheet source, so each workbook is read as one binary file
(``binaryFile``) and parsed inside its task: the .xlsx container is a zip of
XML parts, from which we take the first sheet of the workbook, the shared
strings, and each cell's stored value (the cached result for a formula).
Styles, formulas and other sheets are ignored.  Every file becomes rows of
(header -> text) maps, and the caller's schema picks and casts the columns,
so many workbooks load in parallel and no file passes through the driver.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reliachem.session import ship_package

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")

COLUMNS = ["source_file", "sheet_row", "cells"]
#: Rows that a task hands on together.
ROWS_AT_ONCE = 5000


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", _NS)
    rid = first.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook names no first sheet")


def _elements(zf: zipfile.ZipFile, part: str, tag: str) -> Iterator[ET.Element]:
    """The part's elements of one kind as they are read; each is forgotten once the next is asked for."""
    with zf.open(part) as file:
        parents = []
        for event, element in ET.iterparse(file, events=("start", "end")):
            if event == "start":
                parents.append(element)
                continue
            parents.pop()
            if element.tag == f"{{{_NS['m']}}}{tag}":
                yield element
                parents[-1].remove(element)


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in _elements(zf, "xl/sharedStrings.xml", "si")]


def _sheet_cells(zf: zipfile.ZipFile, strings: list[str]) -> Iterator[tuple[int, dict[int, str | None]]]:
    """Row number (from 0) and cell texts by column of each row of the first sheet, in file order."""
    for row in _elements(zf, _first_sheet_path(zf), "row"):
        found: dict[int, dict[int, str | None]] = {}
        for cell in row.findall("m:c", _NS):
            ref = _CELL_REF.match(cell.get("r", ""))
            if not ref:
                continue
            kind = cell.get("t")
            if kind == "inlineStr":
                value = "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
            else:
                v = cell.find("m:v", _NS)
                value = None if v is None else v.text
                if value is not None and kind == "s":
                    value = strings[int(value)]
            found.setdefault(int(ref.group(2)) - 1, {})[_column_index(ref.group(1))] = value
        yield from found.items()


def sheet_rows(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """Number (from 0) and cell texts of each row of the first sheet that has cells, all of the same width.

    The sheet is read twice, first for its width, so that only one row is held at a time.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        strings = _shared_strings(zf)
        width, last, ordered = 0, -1, True
        for number, cells in _sheet_cells(zf, strings):
            width, ordered, last = max(width, max(cells) + 1), ordered and number > last, number
        rows = _sheet_cells(zf, strings)
        if not ordered:  # no spreadsheet program writes this, but the cells say where they belong
            grid: dict[int, dict[int, str | None]] = {}
            for number, cells in rows:
                grid.setdefault(number, {}).update(cells)
            rows = sorted(grid.items())
        for number, cells in rows:
            yield number, [cells.get(c) for c in range(width)]


def _parse_files(batches):
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            header, found = None, []
            for number, values in sheet_rows(bytes(content)):
                if header is None:
                    names = values if number == 0 else [None] * len(values)
                    header = [h if h is not None else f"column_{i}" for i, h in enumerate(names)]
                if number == 0 or all(v is None for v in values):
                    continue
                found.append((path, number + 1, dict(zip(header, values))))
                if len(found) == ROWS_AT_ONCE:
                    yield pd.DataFrame(found, columns=COLUMNS)
                    found = []
            yield pd.DataFrame(found, columns=COLUMNS)


def read_workbooks(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """(source_file, sheet_row, cells map<header, text>) of every workbook in ``folder``."""
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("path", "content")
    return files.mapInPandas(_parse_files, "source_file string, sheet_row int, cells map<string,string>")


def typed_table(cells: DataFrame, schema: dict[str, str]) -> DataFrame:
    """Pick the schema's columns from the header maps and cast them; blanks become null."""
    cols = []
    for name, dtype in schema.items():
        text = F.element_at("cells", F.lit(name))
        cols.append(F.when(F.length(text) > 0, text).try_cast(dtype).alias(name))
    return cells.select(*cols, "source_file", "sheet_row")
