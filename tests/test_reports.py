"""The cross-source reports against independent counts."""

from __future__ import annotations

import re

from stationseries.plans import reports


def test_station_coverage_groups_days_once(spark, sf001):
    plan = reports.station_coverage(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Aggregate \[station#\d+, date#\d+", plan)) == 1


def test_run_report_counts(spark, sf001, duck):
    got = {r.run_id: r for r in reports.run_report(spark, sf001).collect()}
    assert len(got) == duck.execute("SELECT count(*) FROM collection_runs").fetchall()[0][0]
    exports = dict(duck.execute("SELECT run_id, count(*) FROM raw_observations GROUP BY 1").fetchall())
    stopped = {r[0] for r in duck.execute("SELECT run_id FROM collection_runs WHERE finished_at IS NULL").fetchall()}
    for run_id, row in got.items():
        assert row.export_rows == exports.get(run_id, 0)
        assert row.months_ok <= row.months_requested
        if row.state == "stopped":
            assert run_id in stopped


def test_export_page_agreement_bounds(spark, sf001):
    coverage = {r.station: r for r in reports.station_coverage(spark, sf001).collect()}
    for r in reports.export_page_agreement(spark, sf001).collect():
        assert 0 <= r.days_agreeing <= r.days_compared
        assert r.days_compared <= min(coverage[r.station].export_days, coverage[r.station].page_days)
        assert r.days_compared - r.days_agreeing <= (r.temperature_differs + r.pressure_differs
                                                     + r.cloud_differs + r.wind_differs)
