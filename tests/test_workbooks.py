"""Parsing of spreadsheet workbooks; all cells are made up for the tests."""

import io
import tracemalloc
import zipfile

from reliachem.sources.workbooks import _parse_files, sheet_rows

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _workbook(rows: str) -> bytes:
    parts = {
        "xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{OFFICE}"><sheets><sheet name="a" sheetId="1" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                      '<Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/worksheets/sheet1.xml": f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>",
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in parts.items():
            zf.writestr(name, text)
    return out.getvalue()


def test_a_long_sheet_is_read_row_by_row():
    content = _workbook("".join(f'<row r="{r}"><c r="A{r}"><v>{r}</v></c><c r="B{r}"><v>{r / 7}</v></c></row>' for r in range(1, 20_001)))
    tracemalloc.start()
    n = sum(values[0] == str(number + 1) for number, values in sheet_rows(content))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n == 20_000 and peak < 2_000_000


def test_cells_go_where_they_say_in_any_order():
    import pandas as pd

    content = _workbook('<row><c r="A3"><v>5</v></c><c r="C3"><v>6</v></c></row><row><c r="A1" t="inlineStr"><is><t>id</t></is></c></row><row><c r="B3"><v>7</v></c></row>')
    found = pd.concat(_parse_files([pd.DataFrame({"path": ["f"], "content": [content]})]))
    assert found.to_dict("records") == [{"source_file": "f", "sheet_row": 3, "cells": {"id": "5", "column_1": "7", "column_2": "6"}}]
