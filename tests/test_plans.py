"""Physical-plan checks: filters reach the scan, columns are pruned, no Python in the hot path."""

import os

from pluvio.operators.alerts import exceedances_for_date
from pluvio.plans import reports
from pluvio.sources.tables import TableFolder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_alert_plan_is_pruned_and_jvm_only(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    # The alerts are stored before they are ranked; what finds them is planned here.
    plan = _plan(exceedances_for_date(TableFolder(spark, folder).hourly(), "2024-02-15"))
    assert plan.count("FileScan") == 1
    assert "PushedFilters: [IsNotNull(timestamp_hour), LessThan(timestamp_hour" in plan
    assert "updated_at" not in plan.split("ReadSchema")[1].split("\n")[0]
    for whole in (plan, _plan(reports.exceedance_alerts(spark, folder))):
        assert "BatchEvalPython" not in whole and "ArrowEvalPython" not in whole


def test_day_range_filter_reaches_the_scan(spark, data_dir):
    df = reports.hourly_rollup(spark, os.path.join(data_dir, "sf0.001"), "2024-01-01", "2024-01-31")
    plan = _plan(df)
    assert "GreaterThanOrEqual(timestamp" in plan and "LessThan(timestamp" in plan
    assert "extraction_timestamp" not in plan
