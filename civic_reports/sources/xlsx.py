"""Values-only reader for the first sheet of an XLSX workbook, run inside Spark tasks.

Covers what exports contain: shared strings, inline strings, numbers, dates, booleans and sparse cells.
Merged cells are not filled.  Numbers are returned as text the way they are stored.  Workbooks keep dates as
numbers of days; in columns of times they become the text that other exports have.  Text that merely looks
like such a number stays text.

A workbook is in memory in its packed form only, and a sheet has 1,048,576 rows at most.
"""

from __future__ import annotations

import datetime as dt
import functools
import io
import zipfile
import xml.etree.ElementTree as ET

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships"}
_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_ROW, _CELL, _VALUE, _TEXT = (f"{{{_NS['m']}}}{tag}" for tag in ("row", "c", "v", "t"))
# Bytes of a sheet that are parsed at a time.
_CHUNK = 1 << 16

#: Day 0 of date cells, in ordinary workbooks and in those that count days from 1904.
DAY_ZERO, DAY_ZERO_1904 = dt.datetime(1899, 12, 30), dt.datetime(1904, 1, 1)
_DAY = dt.timedelta(days=1)


class Number(str):
    """A cell that holds a number, as text the way it is stored."""


def time_text(days: str, day_zero: dt.datetime = DAY_ZERO) -> str:
    """A date cell's number of days, with the time as a fraction, as export time text to the whole second.

    Numbers beyond the calendar stay as they are, and so can't be read as a time later.
    """
    try:
        t = day_zero + dt.timedelta(seconds=round(float(days) * 86400))
    except OverflowError:
        return days
    return f"{t.day:02}.{t.month:02}.{t.year:04}, {t.hour:02}:{t.minute:02}:{t.second:02}"


@functools.cache
def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def day_zero(content: bytes) -> dt.datetime:
    """The day from which a workbook counts its dates."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        settings = ET.fromstring(zf.read("xl/workbook.xml")).find("m:workbookPr", _NS)
    return DAY_ZERO_1904 if settings is not None and settings.get("date1904") in ("1", "true") else DAY_ZERO


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    workbook = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = workbook.find("m:sheets/m:sheet", _NS)
    rel_id = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{{{_REL_NS}}}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else "xl/" + target
    return "xl/worksheets/sheet1.xml"


def sheet_rows(content: bytes):
    """Yield ``(row_number, {column_index: text})`` for every row of the first sheet, reading row by row."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            with zf.open("xl/sharedStrings.xml") as part:
                shared = [_text(si) for si in _elements(part, "si")]
        with zf.open(_first_sheet_path(zf)) as part:
            yield from _rows(part, shared)


def _elements(part, tag: str):
    """The elements of one tag, each dropped from memory when the next one is read."""
    parents = []
    for event, node in ET.iterparse(part, events=("start", "end")):
        if event == "start":
            parents.append(node)
            continue
        parents.pop()
        if node.tag == f"{{{_NS['m']}}}{tag}":
            yield node
            parents[-1].remove(node)


class _SheetReader:
    """Takes a sheet's tags and texts from the parser and keeps the rows that are complete, but no elements."""

    def __init__(self, shared: list[str]):
        self.shared, self.rows, self.row_number = shared, [], 0
        self.wanted, self.reading = None, False

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == self.wanted:
            self.reading = True
        elif tag == _CELL:
            self.position += 1
            self.ref, self.kind, self.pieces = attributes.get("r"), attributes.get("t"), []
            self.wanted = _TEXT if self.kind == "inlineStr" else _VALUE
        elif tag == _ROW:
            self.row_number = int(attributes.get("r") or self.row_number + 1)
            self.values, self.position = {}, -1

    def data(self, text: str) -> None:
        if self.reading:
            self.pieces.append(text)

    def end(self, tag: str) -> None:
        if tag == self.wanted:
            self.reading = False
        elif tag == _CELL:
            self.wanted = None
            if self.pieces or self.kind == "inlineStr":
                col = _column_index(self.ref.rstrip("0123456789")) if self.ref else self.position
                self.values[col] = self._value("".join(self.pieces))
        elif tag == _ROW:
            self.rows.append((self.row_number, self.values))

    def _value(self, text: str) -> str:
        if self.kind in ("inlineStr", "str", "e", "d"):
            return text
        if self.kind == "s":
            return self.shared[int(text)]
        if self.kind == "b":
            return "TRUE" if text == "1" else "FALSE"
        return Number(text)


def _rows(part, shared: list[str]):
    reader = _SheetReader(shared)
    parser = ET.XMLParser(target=reader)
    while chunk := part.read(_CHUNK):
        parser.feed(chunk)
        yield from reader.rows
        reader.rows.clear()
    parser.close()
    yield from reader.rows


def workbook_rows(content: bytes, names: dict[str, str], header_row: int = 1, times: tuple[str, ...] = ("created_at",)):
    """Yield ``(row_number, {name: value})`` for the rows below ``header_row`` that have a value under a header
    listed in ``names``.  Date cells of the columns named in ``times`` come out as export time text."""
    headers: dict[int, str] = {}
    first_day = day_zero(content)
    for row_number, values in sheet_rows(content):
        if row_number == header_row:
            headers = {c: names[v] for c, v in values.items() if v in names}
        elif row_number > header_row:
            known = {headers[c]: v for c, v in values.items() if c in headers}
            for name in times:
                if isinstance(known.get(name), Number):
                    known[name] = time_text(known[name], first_day)
            if known:
                yield row_number, known


def write_simple_xlsx(rows: list[list[str | dt.datetime | None]]) -> bytes:
    """Build a minimal one-sheet workbook: text as inline strings, times as date cells, nothing for None."""
    def letters(ci: int) -> str:
        found, n = "", ci + 1
        while n:
            n, r = divmod(n - 1, 26)
            found = chr(65 + r) + found
        return found

    def cell(column: str, ri: int, v: str | dt.datetime) -> str:
        if isinstance(v, dt.datetime):
            return f'<c r="{column}{ri}" s="1"><v>{(v - DAY_ZERO) / _DAY!r}</v></c>'
        text = v.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")
        return f'<c r="{column}{ri}" t="inlineStr"><is><t>{text}</t></is></c>'

    columns = [letters(ci) for ci in range(max(map(len, rows), default=0))]
    main, related = _NS["m"], _NS["r"]
    sheet = "".join(f'<row r="{ri}">{"".join([cell(column, ri, v) for column, v in zip(columns, row) if v is not None])}</row>'
                    for ri, row in enumerate(rows, start=1))
    # Cell style 1 shows a number as date and time (built-in format 22).
    parts = {"xl/workbook.xml": f'<workbook xmlns="{main}" xmlns:r="{related}"><sheets>'
                                '<sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>',
             "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{_REL_NS}">'
                                           f'<Relationship Id="rId1" Type="{related}/worksheet" Target="worksheets/sheet1.xml"/>'
                                           f'<Relationship Id="rId2" Type="{related}/styles" Target="styles.xml"/></Relationships>',
             "xl/styles.xml": f'<styleSheet xmlns="{main}"><cellXfs><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs></styleSheet>',
             "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{main}"><sheetData>{sheet}</sheetData></worksheet>'}
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in parts.items():
            zf.writestr(name, '<?xml version="1.0" encoding="UTF-8"?>' + text)
    return buf.getvalue()
