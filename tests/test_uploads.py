"""Upload jobs against their DuckDB statements, and edge cases on small frames."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stationseries.operators import uploads as ops
from stationseries.plans import uploads as plans
from stationseries.sources.tables import encoded_schema

from conftest import assert_same


def test_monthly_averages_match_sql(spark, sf001, duck):
    assert_same(plans.monthly_averages(spark, sf001), duck, plans.MONTHLY_AVERAGES_SQL)


def test_canonical_matches_sql(spark, sf001, duck):
    df = plans.canonical_table(spark, sf001)
    assert df.count() == duck.execute("SELECT count(*) FROM weekly_uploads").fetchall()[0][0]
    assert_same(df, duck, plans.CANONICAL_SQL)


def test_daily_series_match_sql(spark, sf001, duck):
    assert_same(plans.daily_series(spark, sf001), duck, plans.DAILY_SERIES_SQL)


def test_describe_match_sql(spark, sf001, duck):
    assert_same(plans.describe_temperatures(spark, sf001), duck, plans.DESCRIBE_TEMPERATURES_SQL)


def test_available_years_match_sql(spark, sf001, duck):
    assert_same(plans.available_years(spark, sf001), duck, plans.AVAILABLE_YEARS_SQL)


def test_null_profile_match_sql(spark, sf001, duck):
    assert_same(plans.null_profile(spark, sf001), duck, plans.NULL_PROFILE_SQL)


def test_month_stats_match_sql(spark, sf001, duck):
    assert_same(plans.month_stats(spark, sf001), duck, plans.MONTH_STATS_SQL)


def test_page_rows_match_sql_at_small_offset(spark, sf001, duck):
    got = plans.page_rows(spark, sf001, offset=150)
    sql = plans.PAGE_ROWS_SQL.rsplit("OFFSET", 1)[0] + "OFFSET 150"
    assert got.count() == 100
    # Rows equal in (station, date, file_name) may swap, so compare as a multiset.
    assert_same(got, duck, sql)


def _uploads(spark, rows):
    schema = encoded_schema()
    full = []
    for station, file_name, obs_date, temp in rows:
        vals = [station, file_name, obs_date] + [None] * (len(schema) - 3)
        vals[3] = temp
        full.append(tuple(vals))
    return spark.createDataFrame(full, schema)


def test_describe_quartiles_interpolate(spark):
    df = _uploads(spark, [("A", "a_1.csv", f"2014-01-{i + 1}", float(v))
                          for i, v in enumerate([1, 2, 2, 4, 10, 1])])
    r = ops.describe_temperatures(ops.canonical(df)).where("ordinal = 1").first()
    assert r["q25"] == 1.25 and r["q50"] == 2.0 and abs(r["std"] - 3.4448) < 1e-4


def test_daily_series_rules(spark):
    df = _uploads(spark, [
        ("A", "a_0001.csv", "2014-01-5", 1.0),
        ("A", "a_0002.csv", "2014-01-05", 3.0),
        ("A", "a_0002.csv", "2014-01-05", 2.0),
        ("A", "a_0002.csv", "2014-01-05", None),
        ("A", "a_0002.csv", "2014-02-30", 9.0),
        ("A", "a_0002.csv", "31.12.2018", 9.0),
        ("A", "a_0002.csv", "", 9.0),
    ])
    got = [(r.date, r.value) for r in ops.daily_series(df).collect()]
    assert got == [(dt.date(2014, 1, 5), 2.0)]


def test_rounding_is_half_even_on_doubles(spark):
    df = spark.createDataFrame([(0.125,), (1.015,)], "x double")
    from stationseries.functions.expressions import round2
    assert [r[0] for r in df.select(round2(F.col("x"))).collect()] == [0.12, 1.01]


def test_page_rows_seek_equals_sort(spark):
    rows = [("S%d" % (i % 3), "f_%04d.csv" % (i % 5),
             None if i % 11 == 0 else f"2014-0{1 + i % 3}-{1 + i % 7}", float(i)) for i in range(120)]
    canon = ops.canonical(_uploads(spark, rows))
    for offset in (0, 7, 40, 119, 200):
        got = ops.page_rows(canon, offset, size=10).select("station", "date", "file_name").collect()
        want = (canon.orderBy("station", F.col("date").asc_nulls_last(), "file_name")
                .select("station", "date", "file_name").collect()[offset:offset + 10])
        assert got == want


def test_lookup_date_match_sql(spark, sf001, duck):
    assert_same(plans.lookup_date(spark, sf001), duck, plans.LOOKUP_DATE_SQL)


def test_lookup_date_statuses(spark):
    df = _uploads(spark, [("A", "a_1.csv", "2014-01-01", 1.0), ("A", "a_1.csv", "2014-01-03", 3.0),
                          ("B", "b_1.csv", "2014-01-02", 2.0)])
    canon = ops.canonical(df)
    got = {}
    for probe in ("2013-12-31", "2014-01-02"):
        for r in ops.lookup_date(canon, F.lit(probe).cast("date")).collect():
            got.setdefault((probe, r.station), set()).add(r.status)
    assert got[("2013-12-31", "A")] == {"out_of_range"}
    assert got[("2014-01-02", "A")] == {"absent"}
    assert got[("2014-01-02", "B")] == {"found"}
    found = ops.lookup_date(canon, F.lit("2014-01-02").cast("date")).where("station = 'B'").collect()
    params = {r.parameter: r.value for r in found}
    assert len(found) == 34 and params["date"] == "2014-01-02" and params["temperature_day"] == "2.0"


def test_csv_round_trip_is_exact(spark, sf001, duck, tmp_path):
    got = plans.read_observations(spark, sf001, output_dir=str(tmp_path))
    assert_same(got, duck, plans.READ_OBSERVATIONS_SQL)


def test_approx_quartiles_are_values_within_rank_tolerance(spark, sf001):
    import numpy as np

    canon = plans.canonical_table(spark, sf001).toPandas()
    approx = plans.approx_describe_temperatures(spark, sf001).collect()
    exact = {(r.station, r.column_name): r for r in plans.describe_temperatures(spark, sf001).collect()}
    for r in approx:
        values = np.sort(canon.loc[canon.station == r.station, r.column_name].dropna().to_numpy())
        n = len(values)
        e = exact[(r.station, r.column_name)]
        assert (r["count"], r.mean, r["min"], r["max"]) == (e["count"], e.mean, e["min"], e["max"])
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert q in values
            lo, hi = np.searchsorted(values, q, "left"), np.searchsorted(values, q, "right")
            slack = max(1.0, 0.001 * n)
            assert lo - slack <= p * n <= hi + slack


def test_ordered_series_numbers_rows_in_date_order(spark, sf001, duck):
    rows = plans.ordered_series(spark, sf001).collect()
    by_station = {}
    for r in rows:
        by_station.setdefault(r.station, []).append(r)
    for station, items in by_station.items():
        items.sort(key=lambda r: r.row_no)
        assert [r.row_no for r in items] == list(range(1, len(items) + 1))
        assert all(a.date <= b.date for a, b in zip(items, items[1:]))
    want = duck.execute(f"SELECT count(*) FROM ({plans.CANONICAL_SQL}) c WHERE date IS NOT NULL").fetchall()[0][0]
    assert len(rows) == want


def test_ordered_series_match_sql(spark, sf001, duck):
    assert_same(plans.ordered_series(spark, sf001), duck, plans.ORDERED_SERIES_SQL)


def test_exported_tables_read_back_unchanged(spark, sf001, duck, tmp_path):
    assert_same(plans.export_observations(spark, sf001), duck, plans.CANONICAL_SQL)
    assert_same(plans.export_observations(spark, sf001, "monthly", str(tmp_path)), duck, plans.MONTHLY_AVERAGES_SQL)


def test_filters_match_sql(spark, sf001, duck):
    got = plans.export_observations(spark, sf001, "filtered", min_day=3.0, min_evening=-1.0,
                                      date_from="2015-01-01", date_to="2020-06-30")
    assert got.count() > 0
    assert_same(got, duck, f"SELECT * FROM ({plans.CANONICAL_SQL}) WHERE temperature_day >= 3 "
                "AND temperature_evening >= -1 AND date BETWEEN DATE '2015-01-01' AND DATE '2020-06-30'")


def test_page_rows_default_to_the_middle(spark, sf001, duck):
    got = plans.page_rows(spark, sf001)
    assert got.count() == 100
    assert_same(got, duck, plans.PAGE_ROWS_SQL)


def test_export_csv_files_hold_the_tables(spark, sf001, tmp_path):
    from stationseries.sources.sinks import read_files

    report = plans.export_csv(spark, sf001, min_day=99, output_dir=str(tmp_path)).collect()
    canon = plans.canonical_table(spark, sf001)
    stations = {r.station: r for r in canon.groupBy("station").agg(
        F.count("*").alias("n"), F.min("date").alias("first"), F.max("date").alias("last")).collect()}
    assert len(report) == 3 * len(stations)
    for row in report:
        if row.dataset == "processed":
            own = stations[row.station]
            assert (row.rows, row.first_date, row.last_date) == (own.n, own.first, own["last"])
    hot = {r.station: r.n for r in canon.filter("temperature_day >= 99").groupBy("station").agg(F.count("*").alias("n")).collect()}
    assert {r.station: r.rows for r in report if r.dataset == "filtered"} == {s: hot.get(s, 0) for s in stations}
    out = next(tmp_path.glob("stationseries/export_csv/*"))
    assert all(len(list(d.glob("part-*"))) == 1 for d in (out / "filtered").glob("of=*"))
    back = read_files(spark, f"{out}/processed", canon.schema).select(*canon.columns)
    assert back.exceptAll(canon).count() == canon.exceptAll(back).count() == 0


def test_written_files_keep_odd_text(spark, tmp_path):
    from stationseries.sources.sinks import read_files, write_files

    rows = spark.createDataFrame([("a/b", 'x,"y"\nz\\', 0.1, None), ("a/b", "", 1e-300, " t "), ("a/b", "", 1e-300, " t ")],
                                 "station string, name string, v double, note string")
    write_files(rows, rows, f"{tmp_path}/t")
    assert sorted(map(tuple, read_files(spark, f"{tmp_path}/t", rows.schema).drop("of").collect()), key=repr) == sorted(
        map(tuple, rows.collect()), key=repr)


def test_uploads_are_written_without_sparks_file_by_file_steps(spark, sf001, tmp_path):
    """Spark's writer leaves a checksum beside each file, and takes far longer than the small files need."""
    plans.read_observations(spark, sf001, str(tmp_path))
    assert list(tmp_path.rglob("part-*")) and not list(tmp_path.rglob("*.crc"))
