"""RAW merging and encoding, run manifests, logs and diary-page extraction."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import functions as F

from stationseries.functions.expressions import plain_number
from stationseries.operators import collection as col_ops
from stationseries.operators import raw as raw_ops
from stationseries.plans import raw
from stationseries.sources.diary_html import extract_rows
from stationseries.sources.tables import raw_schema

from conftest import assert_same


def test_latest_observations_match_sql(spark, sf001, duck):
    df = raw_ops.latest_observations(spark.read.parquet(f"{sf001}/raw_observations.parquet"))
    assert_same(df, duck, raw.LATEST_OBSERVATIONS_SQL)


def test_encode_raw_match_sql(spark, sf001, duck):
    df = raw_ops.encode_raw(spark.read.parquet(f"{sf001}/raw_observations.parquet"))
    assert_same(df, duck, raw.ENCODE_RAW_OBSERVATIONS_SQL)


def test_raw_to_monthly_match_sql(spark, sf001, duck):
    assert_same(raw.raw_to_monthly_averages(spark, sf001), duck, raw.RAW_TO_MONTHLY_AVERAGES_SQL)


def test_encoding_edge_cases(spark):
    rows = [("A", 1, "2014-01-5", "+5", "759", "Ясно", "СВ 4м/с", "−3", "7 59", "ясно", "Штиль"),
            ("A", 1, "2014-01-6", "Неизвестно", "", "Нет данных", "", "", "—", "Пасмурно", "С 3 м/с")]
    df = spark.createDataFrame(rows, raw_schema())
    got = raw_ops.encode_raw(df).orderBy("obs_date").collect()
    a, b = got
    assert (a.temp_day, a.pressure_day, a.temp_evening, a.pressure_evening) == (5.0, 759.0, -3.0, 0.0)
    assert a.wind_day_ms == 4.0 and a.wind_day_ne == 1 and a.wind_day_n == 0
    assert a.cloud_day_clear == 1 and a.cloud_evening_clear == 0  # other case matches nothing
    assert a.wind_evening_ms == 0.0 and sum(a[f"wind_evening_{d}"] for d in
                                            ["n", "ne", "e", "se", "s", "sw", "w", "nw"]) == 0
    assert (b.temp_day, b.pressure_day, b.temp_evening) == (0.0, 0.0, 0.0)
    assert b.cloud_day_clear + b.cloud_day_overcast == 0 and b.cloud_evening_overcast == 1
    assert b.wind_day_ms == 0.0 and b.wind_evening_ms == 0.0 and b.wind_evening_n == 1


def _cell_row(day, n=11, icon="sun.png"):
    cells = [f"<td>{day}</td>", "<td>+5&nbsp;</td>", "<td>759</td>",
             f'<td><img class="screen_icon" src="/i/{icon}"></td>', "<td></td>",
             "<td><span>СЗ</span><br>\n<span>СЗ 3м/с</span></td>",
             "<td>&minus;2</td>", "<td>760</td>", '<td><img src="/i/dull.png"></td>', "<td></td>",
             "<td>Штиль</td>"]
    return "<tr>" + "".join(cells[:n]) + "</tr>"


def test_page_extraction_rules():
    # A made-up diary page: a navigation table first, then the diary table.
    page = ('<table border="0" align="center"><tr><td>nav</td></tr></table>'
            '<table align="center" valign="top" border="0"><tr><th>h</th></tr><tr><th>h</th></tr>'
            + _cell_row(1) + _cell_row(2, n=10) + _cell_row(3, icon="snow.png") + "</table>")
    has_table, rows = extract_rows(page, 2014, 1)
    assert has_table and len(rows) == 2
    assert rows[0] == ("2014-01-1", "+5", "759", "Ясно", "СЗ 3м/с", "−2", "760", "Нет данных", "Штиль")
    assert rows[1][0] == "2014-01-3" and rows[1][3] == "Неизвестно"
    assert extract_rows("<html><table><tr><td>x</td></tr></table></html>", 2014, 1) == (False, [])


def test_latest_fetch_wins_and_copies_count_once(spark):
    # Made-up fetches of one page: an early one with two rows, a later one with one, stored twice.
    early = ('<table align="center" valign="top" border="0"><tr></tr><tr></tr>'
             + _cell_row(1) + _cell_row(2) + "</table>")
    late = '<table align="center" valign="top" border="0"><tr></tr><tr></tr>' + _cell_row(1) + "</table>"
    t0, t1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 5)
    pages = spark.createDataFrame(
        [("A", 7, 2014, 1, t0, 200, early), ("A", 7, 2014, 1, t1, 200, late),
         ("A", 7, 2014, 1, t1, 200, late), ("A", 7, 2014, 2, t0, 503, None),
         ("A", 7, 2014, 3, t0, 200, early), ("A", 7, 2014, 3, t1, 503, None),
         ("A", 7, 2014, 4, t0, 200, "<html>no table</html>"), ("A", 7, 2014, 5, t0, 200, None),
         ("A", 7, 2014, 6, t0, 200, '<table align="center" valign="top" border="0"><tr></tr></table>')],
        "station string, run_id bigint, year int, month int, fetched_at timestamp, http_status int, html string")
    extracted = col_ops.extract_pages(pages)
    rows = col_ops.page_raw_rows(col_ops.latest_extraction(extracted)).collect()
    assert [(r.month, r.row_no) for r in rows] == [(1, 1)]
    runs = spark.createDataFrame([(7, "A", "01.2014", "07.2014", t0, t1)],
                                 "run_id bigint, station string, start_month string, end_month string, "
                                 "started_at timestamp, finished_at timestamp")
    cov = {r.month: (r.status, r.rows) for r in col_ops.ingest_coverage(runs, pages, extracted).collect()}
    assert cov == {1: ("ok", 1), 2: ("http_error", 0), 3: ("http_error", 0), 4: ("no_table", 0),
                   5: ("no_table", 0), 6: ("empty", 0), 7: ("missing", 0)}


def _rows_with(parse_fn, html, year, month):
    from stationseries.sources import diary_html

    original = diary_html.parse
    diary_html.parse = parse_fn
    try:
        return diary_html.tree_rows(html, year, month)
    finally:
        diary_html.parse = original


def test_fast_tokenizer_matches_html_parser_on_stored_pages(sf001):
    import os

    import pandas as pd

    from stationseries.sources import diary_html

    for folder in (sf001, os.path.join(os.path.dirname(sf001), "odd")):
        pages = pd.read_parquet(os.path.join(folder, "diary_pages.parquet"), columns=["year", "month", "html"])
        for html, year, month in zip(pages["html"], pages["year"], pages["month"]):
            if html is None:
                continue
            assert (_rows_with(diary_html.parse_standard, html, int(year), int(month))
                    == _rows_with(diary_html.parse, html, int(year), int(month)))


def test_cells_matched_in_place_equal_those_of_the_tree(sf001):
    import os

    import pandas as pd

    from stationseries.sources import diary_html

    pages = pd.read_parquet(os.path.join(sf001, "diary_pages.parquet"), columns=["html"])["html"].dropna().tolist()
    assert sum(diary_html.plain_cells(p) is not None for p in pages) > 0.9 * len(pages)
    good = next(p for p in pages if diary_html.plain_cells(p))
    # Made up: markup that a match in place could misread.
    changes = [("<body>", '<body><!-- <table align="center" valign="top" border="0"><tr><td>1</td></tr></table> -->'),
               ("<body>", '<body><a title="> <table align=center valign=top border=0>">x</a>'), ("</td></tr>", "</tr>"),
               ("</td><td", "</td></body><td"), ("<td", "<td><b>x</b></td><td"), ("+", "&#43;"), ("<tr>", "<TR>"),
               ("</span>", ""), ("<td></td>", "<td/>"), ("</table>", "")]
    for page in [*pages, *(good.replace(old, new) for old, new in changes)]:
        assert extract_rows(page, 2015, 3) == diary_html.tree_rows(page, 2015, 3)


def test_unusual_markup_goes_to_html_parser():
    from stationseries.sources import diary_html

    # Made-up markup: a commented-out decoy table and a script holding a tag.
    page = ('<!-- <table align="center" valign="top" border="0"> --><script>var t = "<td>";</script>'
            '<table align="center" valign="top" border="0"><tr></tr><tr></tr>' + _cell_row(9) + "</table>")
    assert diary_html.parse_fast(page) is None
    has_table, rows = extract_rows(page, 2015, 3)
    assert has_table and rows[0][0] == "2015-03-9"
    assert diary_html.parse_fast("<p>a < b</p>") is None


def _export(day, run, text):
    return ("A", run, day, text, "750", "Ясно", "С 1м/с", text, "750", "Ясно", "С 1м/с", dt.datetime(2025, 1, run))


def test_appended_batches_keep_the_latest_row(spark, tmp_path):
    from stationseries.streaming.jobs import append_latest, read_latest

    table, schema = str(tmp_path / "latest"), raw_schema().add("loaded_at", "timestamp")
    first = spark.createDataFrame([_export("2014-01-5", 1, "+1"), _export("2014-02-5", 1, "+2")], schema)
    second = spark.createDataFrame([_export("2014-02-5", 2, "+9"), _export("2014-02-5", 1, "+5"),
                                    _export("2014-02-30", 3, "+7")], schema)
    for batch in (first, second, first, second):  # the last two are replayed
        append_latest(batch, table)
    got = sorted((r.date.isoformat(), r.temp_day) for r in read_latest(spark, table).collect())
    assert got == [("2014-01-05", "+1"), ("2014-02-05", "+9")]


def test_latest_observations_follow_a_changed_input(spark, tmp_path):
    schema = raw_schema().add("loaded_at", "timestamp")
    path = str(tmp_path / "raw_observations.parquet")
    for text in ("+1", "+2"):
        spark.createDataFrame([_export("2014-01-5", 1, text)], schema).write.mode("overwrite").parquet(path)
        assert [r.temp_day for r in raw.latest_observations(spark, str(tmp_path)).collect()] == [text]


def test_missing_readings_can_stay_missing(spark):
    rows = [("A", 1, "2014-01-5", "Неизвестно", "—", "Ясно", "Штиль", "−3", "751", "Ясно", "СЗ 4м/с"),
            ("A", 1, "2014-01-6", None, "", "Ясно", "С 3", "0", None, "Ясно", None)]
    df = spark.createDataFrame(rows, raw_schema())
    names = ["temp_day", "pressure_day", "wind_day_ms", "temp_evening", "pressure_evening", "wind_evening_ms"]
    got = raw_ops.encode_raw(df, missing="null").orderBy("obs_date").select(*names).collect()
    assert [tuple(r) for r in got] == [(None, None, 0.0, -3.0, 751.0, 4.0), (None, None, None, 0.0, None, None)]
    got = raw_ops.encode_raw(df).orderBy("obs_date").select(*names).collect()
    assert [tuple(r) for r in got] == [(0.0, 0.0, 0.0, -3.0, 751.0, 4.0), (0.0,) * 6]


def test_only_plain_numbers_are_read(spark):
    from stationseries.functions.expressions import parse_pressure, parse_temperature, parse_wind_speed

    df = spark.createDataFrame([("5d", "NaN", "С 5dм/с"), ("+5.5", " 760 ", "С 3м/с")], "t string, p string, w string")
    got = df.select(parse_temperature("t"), parse_pressure("p"), parse_wind_speed("w")).collect()
    assert [tuple(r) for r in got] == [(0.0, 0.0, 0.0), (5.5, 760.0, 3.0)]


def test_current_table_takes_late_rows_and_ignores_repeats(spark, sf001, tmp_path):
    from stationseries.plans import raw as plans
    from stationseries.sources.tables import read_table

    rows, table = read_table(spark, sf001, "raw_observations"), f"{tmp_path}/current"
    early = rows.filter("run_id % 2 = 0")
    plans.upsert_latest(early, table)
    plans.upsert_latest(rows, table)
    files = sorted(tmp_path.rglob("part-*.parquet"))
    held = spark.read.parquet(table).count()
    plans.upsert_latest(early, table)
    assert spark.read.parquet(table).count() == held and set(files) <= set(tmp_path.rglob("part-*.parquet"))
    whole = plans.latest_observations(spark, sf001, f"{tmp_path}/other")
    current = plans.read_current(spark, table).select(whole.columns)
    assert current.exceptAll(whole).count() == whole.exceptAll(current).count() == 0


def test_pages_reach_python_tasks_in_small_batches(spark):
    """1,000 made-up pages of 150 KB: no batch may hold all pages of a task."""
    pages = spark.range(1000).selectExpr(
        "id AS run_id", "'S1' AS station", "2020 AS year", "1 AS month", "TIMESTAMP'2020-02-01' AS fetched_at",
        "200 AS http_status", "repeat('x', 150000) AS html")
    col_ops.extract_latest(pages)
    sizes = col_ops.latest_fetches(pages).mapInArrow(
        lambda batches: (pa.RecordBatch.from_pydict({"rows": [b.num_rows], "size": [b.nbytes]}) for b in batches), "rows long, size long")
    found = sizes.collect()
    assert sum(r["rows"] for r in found) == 1000 and max(r["size"] for r in found) < 12e6


def test_a_number_is_worked_out_once():
    """Spark works an expression inside a condition out again for each mention."""
    assert str(plain_number(F.col("reading"))).count("reading") == 1


def test_wind_text_is_taken_apart_without_pattern_searches(spark):
    from stationseries.functions.expressions import first_token, last_token

    for token in (first_token, last_token):
        assert "regexp" not in str(token(F.col("wind")))
    # Made up for this test: every kind of white space between, before and after the tokens.
    texts = [f"{c}СЗ{c}x{c}{c}3м/с{c}" for c in map(chr, range(0x3001)) if c.isspace()] + ["", " ", "С", "​С ​"]
    rows = spark.createDataFrame([(t,) for t in texts], "wind string").select("wind", first_token(F.col("wind")), last_token(F.col("wind")))
    assert all((first, last) == ((t.split() or [""])[0], (t.split() or [""])[-1]) for t, first, last in rows.collect())


def test_day_rows_of_a_page_are_searched_once(monkeypatch):
    from stationseries.sources import diary_html

    searched = []

    class Cells:
        def findall(self, row):
            searched.append(row)
            return []

    monkeypatch.setattr(diary_html, "_CELL", Cells())
    day = "<tr>" + "".join(f"<td>{i}</td>" for i in range(diary_html.MIN_CELLS)) + "</tr>"
    head = "<tr><th>1</th></tr>" * diary_html.HEADER_ROWS
    found, rows = diary_html.extract_rows(f'<table align="center" valign="top" border="0">{head}{day * 3}</table>', 2020, 1)
    assert found and len(rows) == 3 and len(searched) == diary_html.HEADER_ROWS
