"""Reading and writing workbook files (.xlsx) held in a table or a folder.

An .xlsx file is a zip archive of XML parts: the workbook part names the
sheets, each sheet part holds its rows, and text cells may point into a
shared-strings part.  A date is a plain number whose cell style has a date
format, so styles are read too.  Executors decode the files row by row; a
single file can't be split, so parallelism comes from the number of files.

Files come as a DataFrame with a binary ``content`` column and any key
columns; :func:`files_in_folder` makes one from a folder.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import islice
from xml.etree import ElementTree
from xml.parsers import expat
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from progress_analytics.functions.dates import parse_sheet_date, serial_to_timestamp

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006"
_M = f"{{{MAIN}}}"
_REFERENCE = re.compile(r"([A-Z]+)([0-9]+)")
#: Built-in number formats that show a date or a time.
DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
#: Parts of a format code that are shown as they are, or name a colour or language.
_LITERAL = re.compile(r'"[^"]*"|\\.|_.|\*.|\[(?![hms]+\])[^\]]*\]', re.IGNORECASE)
#: What a damaged or foreign file raises.
UNREADABLE = (zipfile.BadZipFile, ElementTree.ParseError, expat.ExpatError, KeyError, ValueError, IndexError,
              AttributeError, EOFError, OSError, RuntimeError, NotImplementedError, TypeError, zlib.error)
#: Rows handed to Spark at a time.
BATCH_ROWS = 20_000


#: Days from 1899-12-30 to 1904-01-01, where dates of some workbooks begin.
DAYS_TO_1904 = 1462


class DateSerial(float):
    """Number of a cell that is formatted as a date, in days since 1899-12-30."""


def _text_of(node) -> str:
    # Rich text has several runs; phonetic guides (rPh) are not part of the value.
    return "".join(t.text or "" for path in (f"{_M}t", f"{_M}r/{_M}t") for t in node.findall(path))


class Workbook:
    """One .xlsx file: sheet names and the cells of each sheet."""

    def __init__(self, content: bytes | None) -> None:
        self.zip = zipfile.ZipFile(io.BytesIO(content or b""))
        book = ElementTree.fromstring(self.zip.read("xl/workbook.xml"))
        links = ElementTree.fromstring(self.zip.read("xl/_rels/workbook.xml.rels"))
        targets = {link.get("Id"): link.get("Target") for link in links}
        settings = book.find(f"{_M}workbookPr")
        since_1904 = settings is not None and settings.get("date1904", "0").lower() in ("1", "true", "on")
        self.date_shift = DAYS_TO_1904 if since_1904 else 0
        self.parts = {}
        for sheet in book.iter(f"{_M}sheet"):
            target = targets[sheet.get(f"{{{LINKS}}}id")]
            self.parts[sheet.get("name")] = target[1:] if target.startswith("/") else f"xl/{target}"
        self.strings = [_text_of(item) for item in self._part("xl/sharedStrings.xml").findall(f"{_M}si")]
        self.date_styles = self._date_styles()

    def _part(self, name: str) -> ElementTree.Element:
        present = name in self.zip.namelist()
        return ElementTree.fromstring(self.zip.read(name)) if present else ElementTree.Element("none")

    def _date_styles(self) -> set[int]:
        styles = self._part("xl/styles.xml")
        dates = set(DATE_FORMATS)
        for custom in styles.iter(f"{_M}numFmt"):
            code = _LITERAL.sub("", custom.get("formatCode", ""))
            if re.search("[ymdhs]", code.replace("General", ""), re.IGNORECASE):
                dates.add(int(custom.get("numFmtId")))
        formats = styles.findall(f"{_M}cellXfs/{_M}xf")
        return {place for place, style in enumerate(formats) if int(style.get("numFmtId", 0)) in dates}

    def check(self, sheet: str) -> None:
        """Raises unless the sheet is complete, well-formed XML."""
        with self.zip.open(self.parts[sheet]) as source:
            expat.ParserCreate().ParseFile(source)

    def _value(self, cell) -> float | str | None:
        kind = cell.get("t", "n")
        if kind == "inlineStr":
            node = cell.find(f"{_M}is")
            return None if node is None else _text_of(node)
        text = cell.findtext(f"{_M}v")
        if not text:
            return None
        if kind == "s":
            return self.strings[int(text)]
        if kind == "d":
            moment = datetime.fromisoformat(text).replace(tzinfo=None)
            return DateSerial((moment - datetime(1899, 12, 30)).total_seconds() / 86400)
        if kind != "n":
            return text
        number = float(text)
        # Only numbers shown as dates follow the workbook's date system; others were typed as they are.
        return DateSerial(number + self.date_shift) if int(cell.get("s", 0)) in self.date_styles else number

    def rows(self, sheet: str) -> Iterator[tuple[int, dict[int, float | str]]]:
        """(row number, {column number: value}) of the rows stored; both count from 1."""
        number = 0
        with self.zip.open(self.parts[sheet]) as source:
            parents = []
            for event, node in ElementTree.iterparse(source, events=("start", "end")):
                if event == "start":
                    parents.append(node)
                    continue
                parents.pop()
                if node.tag != f"{_M}row":
                    continue
                number, column, cells = int(node.get("r", number + 1)), 0, {}
                for cell in node.findall(f"{_M}c"):
                    column += 1
                    if place := _REFERENCE.fullmatch(cell.get("r", "")):
                        column = 0
                        for letter in place[1]:
                            column = column * 26 + ord(letter) - 64
                    value = self._value(cell)
                    if value is not None:
                        cells[column] = value
                yield number, cells
                parents[-1].clear()


def sheet_records(
    book: Workbook,
    sheet: str,
    columns: dict[str, str] | dict[int, str],
    header_row: int = 1,
    last_row: int | None = None,
) -> Iterator[dict]:
    """Rows below the header up to the last one with a date or a wanted value.

    ``columns`` names the values by header text or by column number.  Blank rows
    in between are part of the sheet and are returned, whether the file stores
    them or not.
    """
    places = {name: column for column, name in columns.items() if isinstance(column, int)}
    done = header_row
    for number, cells in book.rows(sheet):
        if number == header_row:
            for column, text in cells.items():
                if column > 1 and str(text).strip() in columns:
                    places.setdefault(columns[str(text).strip()], column)
        if number <= header_row or (last_row and number > last_row):
            continue
        values = {name: cells.get(column) for name, column in places.items()}
        values = {name: float(value) for name, value in values.items() if isinstance(value, float)}
        date = cells.get(1)
        if not values and date is None:
            continue
        for blank in range(done + 1, number):
            yield {"sheet": sheet, "seq": blank}
        done = number
        yield {
            "sheet": sheet,
            "seq": number,
            "date_num": float(date) if isinstance(date, float) else None,
            "date_text": date if isinstance(date, str) else None,
            "is_date": isinstance(date, DateSerial),
            **values,
        }


def _with_keys(origin: pa.RecordBatch, keys: list[str], rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    """Records of one file with the file's ``keys`` in front.

    Only the keys are repeated: the file's content times its rows would not fit in memory.
    """
    repeated = origin.select(keys).take(pa.array([0] * len(rows), pa.int64()))
    known = [repeated.column(key).cast(schema.field(key).type) for key in keys]
    new = [pa.array([row.get(name) for row in rows], schema.field(name).type) for name in schema.names[len(keys):]]
    return pa.RecordBatch.from_arrays(known + new, names=schema.names)


def _decode(files: DataFrame, keys: list[str], fields: str, records, failed=None) -> DataFrame:
    """``keys`` and ``fields`` of the records that ``records(file row)`` gives for each file.

    A file's records count only once all were read.  If it is unreadable, those
    of ``failed(error)`` take their place; without ``failed`` the run stops.
    """
    made = T.StructType.fromDDL(fields)
    schema = T.StructType([files.schema[key] for key in keys] + made.fields)
    target = to_arrow_schema(schema)

    def read(origin: pa.RecordBatch) -> list[pa.RecordBatch]:
        packed, found = [], records(origin.to_pylist()[0])
        while rows := list(islice(found, BATCH_ROWS)):
            packed.append(_with_keys(origin, keys, rows, target))
        return packed

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in range(batch.num_rows):
                origin = batch.slice(place, 1)
                try:
                    yield from read(origin)
                except UNREADABLE as error:
                    if failed is None:
                        raise
                    if rows := failed(error):
                        yield _with_keys(origin, keys, rows, target)

    return files.mapInArrow(decode, schema)


def files_in_folder(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """(file, content) of the workbook files under ``path``, folders below it included."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
    return reader.load(path).select(F.col("path").alias("file"), "content")


def list_sheets(files: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``sheet`` and ``error``: a row per sheet, or one with the error of an unreadable file."""
    return scan_sheets(files, {}, keys, sheets=[], with_files=True).select(*keys, "sheet", "error")


def scan_sheets(
    files: DataFrame,
    columns: dict[str, str] | dict[str, dict[int, str]],
    keys: list[str],
    sheets: list[str] | None = None,
    header_row: int = 1,
    last_row: int | None = None,
    with_files: bool = False,
) -> DataFrame:
    """Sheet rows of workbook files: ``keys``, sheet, seq, date_num, date_text, is_date and the metrics.

    ``columns`` maps header texts to output names, so neither the order of
    columns nor further ones matter.  Where headers can't be trusted, it maps
    each sheet to its column numbers and their names instead.  Column A holds
    the date.  ``sheets`` names those to read, all by default.

    Every file is decoded once, and unreadable ones give no rows.  ``with_files``
    adds a row without ``seq`` for each sheet, read or not, and one with the
    ``error`` of each unreadable file.
    """
    by_place = any(isinstance(names, dict) for names in columns.values())
    names = [name for part in columns.values() for name in part.values()] if by_place else columns.values()

    def records(row: dict) -> Iterator[dict]:
        book = Workbook(row["content"])
        for sheet in book.parts:
            if with_files:
                yield {"sheet": sheet}
            if sheets is None or sheet in sheets:
                yield from sheet_records(book, sheet, columns.get(sheet, {}) if by_place else columns, header_row, last_row)
            else:
                book.check(sheet)

    def failed(error: Exception) -> list[dict]:
        return [{"error": f"{type(error).__name__}: {error}"}] if with_files else []

    metrics = "".join(f", `{name}` double" for name in dict.fromkeys(names))
    fields = f"sheet string, seq bigint, date_num double, date_text string, is_date boolean{metrics}"
    fields += ", error string" if with_files else ""
    return _decode(files.select(*keys, "content"), keys, fields, records, failed)


def sheet_time() -> Column:
    """Time axis of scanned rows: dates count as they stand, plain numbers follow the logs' own convention."""
    return F.when(F.col("is_date"), serial_to_timestamp("date_num")).otherwise(parse_sheet_date())


def read_cells(files: DataFrame, keys: list[str]) -> DataFrame:
    """Every non-empty cell: ``keys``, sheet, row_no, col_no, and its number or text."""

    def records(row: dict) -> Iterator[dict]:
        book = Workbook(row["content"])
        for sheet in book.parts:
            for number, cells in book.rows(sheet):
                for column, value in cells.items():
                    kind = "number" if isinstance(value, float) else "text"
                    yield {"sheet": sheet, "row_no": number, "col_no": column, kind: value}

    fields = "sheet string, row_no bigint, col_no bigint, number double, text string"
    return _decode(files.select(*keys, "content"), keys, fields, records)


def _letters(column: int) -> str:
    letters = ""
    while column:
        column, rest = divmod(column - 1, 26)
        letters = chr(65 + rest) + letters
    return letters


def _cell_xml(row: int, column: int, value: float | str) -> str:
    place = f"{_letters(column)}{row}"
    if isinstance(value, str):
        return f'<c r="{place}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
    return f'<c r="{place}"><v>{value!r}</v></c>'


def workbook_bytes(sheets: dict[str, dict[tuple[int, int], float | str]]) -> bytes:
    """An .xlsx file with the given cells, {sheet: {(row, column): value}}, both from 1."""
    numbered = list(enumerate(sheets.items(), start=1))
    names = "".join(f'<sheet name={quoteattr(name)} sheetId="{i}" r:id="rId{i}"/>' for i, (name, _) in numbered)
    links = "".join(
        f'<Relationship Id="rId{i}" Type="{LINKS}/worksheet" Target="worksheets/sheet{i}.xml"/>' for i, _ in numbered
    )
    kind = "application/vnd.openxmlformats-officedocument.spreadsheetml"
    types = "".join(
        f'<Override PartName="/xl/worksheets/sheet{i}.xml" ContentType="{kind}.worksheet+xml"/>' for i, _ in numbered
    )
    parts = {
        "[Content_Types].xml": f'<Types xmlns="{PACKAGE}/content-types"><Default Extension="rels" '
        'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{kind}.sheet.main+xml"/>{types}</Types>',
        "_rels/.rels": f'<Relationships xmlns="{PACKAGE}/relationships">'
        f'<Relationship Id="rId1" Type="{LINKS}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{LINKS}"><sheets>{names}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PACKAGE}/relationships">{links}</Relationships>',
    }
    for i, (_, cells) in numbered:
        rows: dict[int, list[str]] = {}
        for (row, column), value in sorted(cells.items()):
            rows.setdefault(row, []).append(_cell_xml(row, column, value))
        body = "".join(f'<row r="{row}">{"".join(found)}</row>' for row, found in rows.items())
        parts[f"xl/worksheets/sheet{i}.xml"] = f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>'
    target = io.BytesIO()
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>{xml}')
    return target.getvalue()
