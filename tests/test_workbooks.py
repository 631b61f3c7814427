"""Workbook files: styles, gaps and damage; the logs and reports made from them."""

import io
import zipfile
from datetime import datetime

import pyarrow as pa

from helpers import COURSES
from progress_analytics.operators.workbook_logs import LogFormat, own_format_log
from progress_analytics.plans.checkpoints import new_table_path
from progress_analytics.plans.workbook_jobs import ingest_archive_files, ingest_workbook_files, workbook_report_job
from progress_analytics.sources.tables import RAW_SCHEMAS
from progress_analytics.sources.workbooks import (
    MAIN,
    _with_keys,
    list_sheets,
    read_cells,
    scan_sheets,
    sheet_time,
    workbook_bytes,
)

STYLES = (
    f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="170" formatCode="yyyy/mm/dd"/>'
    '<numFmt numFmtId="171" formatCode="0.0&quot;days&quot;"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs></styleSheet>'
)


def dated_workbook() -> bytes:
    """A made-up study log: dates in several styles, and rows the file leaves out."""
    plain = workbook_bytes({"study_hours": {(1, 1): "date", (1, 2): "勉強時間"}})
    rows = (
        '<row r="2"><c r="A2" s="1"><v>45000</v></c><c r="B2"><v>1</v></c></row>'
        '<row r="3"><c r="A3"><v>45000</v></c><c r="B3"><v>2</v></c></row>'
        '<row r="6"><c r="A6" s="2"><v>45000.5</v></c><c r="B6"><v>3</v></c></row>'
        '<row r="7"><c r="A7" s="3"><v>45000</v></c></row><row r="9"><c r="A9" s="1"/></row>'
    )
    target = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(plain)) as source, zipfile.ZipFile(target, "w") as made:
        for name in source.namelist():
            made.writestr(name, source.read(name).replace(b"</sheetData>", rows.encode() + b"</sheetData>"))
        made.writestr("xl/styles.xml", STYLES)
    return target.getvalue()


def since_1904(content: bytes) -> bytes:
    """The same file with the setting that counts its dates from 1904."""
    target = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as source, zipfile.ZipFile(target, "w") as made:
        for name in source.namelist():
            made.writestr(name, source.read(name).replace(b"<sheets>", b'<workbookPr date1904="1"/><sheets>'))
    return target.getvalue()


def uploads(spark, *files):
    """Files of (learner, day of upload, content), numbered in the order given."""
    rows = [(i, learner, "log.xlsx", datetime(2026, 1, day), content) for i, (learner, day, content) in enumerate(files)]
    return spark.createDataFrame(rows, RAW_SCHEMAS["workbook_files"])


def catalog(spark):
    return spark.createDataFrame(COURSES, RAW_SCHEMAS["practice_courses"])


def test_dates_follow_their_cell_style_and_blank_rows_count(spark):
    rows = scan_sheets(uploads(spark, (1, 1, dated_workbook())), {"勉強時間": "duration"}, ["file_id"])
    found = {r.seq: (r.ts, r.duration) for r in rows.withColumn("ts", sheet_time()).collect()}
    assert found == {
        2: (datetime(2023, 3, 15), 1.0),
        3: (datetime(2023, 3, 13), 2.0),
        4: (None, None),
        5: (None, None),
        6: (datetime(2023, 3, 15, 12), 3.0),
        7: (datetime(2023, 3, 13), None),
    }


def test_rows_of_a_large_file_do_not_repeat_its_content():
    file = pa.RecordBatch.from_pylist([{"file_id": 7, "content": bytes(1_000_000)}])
    schema = pa.schema({"file_id": pa.int64(), "seq": pa.int64()})
    before = pa.default_memory_pool().max_memory()
    rows = _with_keys(file, ["file_id"], [{"seq": seq} for seq in range(1000)], schema)
    assert rows.to_pylist() == [{"file_id": 7, "seq": seq} for seq in range(1000)]
    assert pa.default_memory_pool().max_memory() - before < 100_000_000


def test_unreadable_files_are_listed(spark):
    good = dated_workbook()
    files = uploads(spark, (1, 1, good), (2, 1, None), (3, 1, good[:-40]), (4, 1, b"made-up,csv\n1,2"))
    found = {r.file_id: (r.sheet, r.error is None) for r in list_sheets(files, ["file_id"]).collect()}
    assert found == {0: ("study_hours", True), 1: (None, False), 2: (None, False), 3: (None, False)}


def test_cells_survive_writing_and_reading(spark):
    cells = {(1, 1): " <a> & \"b\" ", (2, 28): -1.25, (30, 1): 1e-9}
    files = uploads(spark, (1, 1, workbook_bytes({"表 & 'x'": cells, "none": {}})))
    found = {(r.row_no, r.col_no): r.text if r.number is None else r.number for r in read_cells(files, []).collect()}
    assert found == cells


def keys_sheet(*rows) -> dict:
    """A keystroke sheet with shuffled columns; rows are (date, misses, correct keys)."""
    cells = {(1, 1): "日付", (1, 2): "ミス", (1, 3): "メモ", (1, 4): "正しく打ったキー"}
    for number, row in enumerate(rows, start=2):
        cells |= {(number, place): value for place, value in zip((1, 2, 4), row) if value is not None}
    return cells


def test_the_latest_readable_file_with_the_sheet_gives_the_log(spark):
    old = workbook_bytes({"short_drill": keys_sheet(("2024-01-01", 1, 99), ("2024-01-02", 2, 98), ("2024-01-03", 3, 97))})
    new = workbook_bytes({"short_drill": keys_sheet(("2024-1-1", 10, 90), ("not a date", None, None), (None, 0, 100), ("2024-01-09",))})
    other = workbook_bytes({"Sheet1": keys_sheet(("2024-01-01", 1, 1))})
    files = uploads(spark, (7, 2, new), (7, 1, old), (7, 3, other), (7, 4, new[:50]), (8, 1, workbook_bytes({"short_drill": keys_sheet(("2024-01-01",))})))
    out = new_table_path(spark)
    for _ in range(2):
        log = ingest_workbook_files(files, catalog(spark), out).orderBy("seq").collect()
        assert [(r.series, r.seq, r.volume, r.score, r.accuracy) for r in log] == [
            ("7/short_drill", 2, 90, 889.0, 90.0),
            ("7/short_drill", 3, None, None, None),
            ("7/short_drill", 4, 100, 1111.0, 100.0),
        ]
    assert [r.file_id for r in spark.read.parquet(f"{out}/unreadable_files").collect()] == [3]
    assert [r.date_text for r in spark.read.parquet(f"{out}/quarantine_bad_dates").collect()] == ["not a date"]


def test_own_formats_derive_their_metrics(spark):
    cells = {(1, 2): "Hits", (1, 3): "Time", (2, 2): 10.0, (2, 3): 4.0, (4, 2): 5.0, (4, 3): 0.0}
    own = LogFormat(
        "darts", {"Hits": "hits", "Time": "time"}, {"volume": "hits", "score": "try_divide(hits, time)", "accuracy": "double(null)"}
    )
    log = own_format_log(uploads(spark, (5, 1, workbook_bytes({"darts": cells}))), own).orderBy("seq").collect()
    assert [(r.series, r.seq, r.volume, r.score) for r in log] == [
        ("5/darts", 2, 10.0, 2.5), ("5/darts", 3, None, None), ("5/darts", 4, 5.0, None),
    ]


def test_reports_hold_the_summary_of_each_log(spark):
    content = workbook_bytes(
        {"short_drill": keys_sheet(("2024-01-01", 10, 90), ("2024-01-02", 0, 100)), "study_hours": {(1, 2): "勉強時間", (2, 2): 2.0}}
    )
    cells = workbook_report_job(uploads(spark, (7, 1, content)), catalog(spark), new_table_path(spark)).collect()
    found = {(r.sheet, r.row_no, r.col_no): r.text if r.number is None else r.number for r in cells}
    assert {r.learner_id for r in cells} == {7}
    assert found["short_drillの表", 1, 1] == "全データの中央値" and found["short_drillの表", 1, 2] == 95.0
    assert found["short_drillの表", 9, 1] == "直近14日間の最大値" and found["short_drillの表", 9, 4] == 100.0
    assert found["short_drillの表", 17, 2] == "1 位 / 2 位" and found["short_drillの表", 16, 2] == "2 位 / 2 位"
    assert found["study_hoursの表", 1, 2] == "値" and found["study_hoursの表", 4, 2] == "1 位 / 1 位"
    assert found["study_hoursの表", 8, 1] == "直近30日間の平均" and found["study_hoursの表", 8, 2] == 2.0


def test_dates_follow_the_date_system_of_their_file(spark):
    files = uploads(spark, (1, 1, since_1904(dated_workbook())))
    rows = scan_sheets(files, {"勉強時間": "duration"}, ["file_id"]).withColumn("ts", sheet_time())
    found = {r.seq: r.ts for r in rows.collect()}
    assert found[2] == datetime(2027, 3, 16) and found[3] == datetime(2023, 3, 13)


def test_archives_are_read_by_position(spark):
    """Headers mislead, and numbers to the right of the log don't belong to it."""
    cells = {(1, 1): "ミス", (1, 3): "正しく打ったキー", (2, 1): "2024-01-01", (2, 2): 90, (2, 3): 10, (2, 5): 1, (3, 5): 7}
    old = workbook_bytes({"short_drill": cells, "study_hours": {(2, 2): 1.5}, "Sheet1": {(2, 2): 3}})
    files = uploads(spark, (7, 1, old), (7, 2, old[:90])).drop("file_name")
    log = ingest_archive_files(files, catalog(spark), new_table_path(spark)).orderBy("series", "seq").collect()
    assert [(r.series, r.seq, r.volume, r.score, r.duration) for r in log] == [
        ("7/short_drill", 2, 90, 889.0, None), ("7/study_hours", 2, None, None, 1.5),
    ]


def test_a_damaged_file_gives_no_rows_at_all(spark):
    whole = workbook_bytes({"study_hours": {(1, 2): "勉強時間", (2, 2): 1.0}, "later": {(2, 2): 1.0}})
    target = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(whole)) as source, zipfile.ZipFile(target, "w") as made:
        for name in source.namelist():
            made.writestr(name, source.read(name)[:-20] if name.endswith("sheet2.xml") else source.read(name))
    files = uploads(spark, (1, 1, target.getvalue()), (2, 1, whole))
    assert [r.file_id for r in scan_sheets(files, {"勉強時間": "duration"}, ["file_id"], ["study_hours"]).collect()] == [1]
