"""Physical plans: built-in expressions only, pruned scans, one scan where
one pass suffices, and one deduplication per report."""

import os

import pytest

from adlytics.operators import profiling
from adlytics.plans import delivery, exports
from adlytics.sources.tables import read_ad_delivery
from tests.test_delivery_reports import REPORTS


def _plan(df, main_only: bool = False) -> str:
    """The executed plan; with ``main_only``, only the main query's final plan
    (adaptive execution also prints the initial plan, and subqueries follow)."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0] if main_only else plan


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_no_python_evaluation(spark, tables_dir, name):
    plan = _plan(REPORTS[name][0](spark, tables_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_export_parser_uses_no_python(spark, tables_dir):
    plan = _plan(exports.export_quarantine(spark, tables_dir))
    assert "EvalPython" not in plan


def test_scans_are_pruned(spark, tables_dir):
    one = profiling.summary_stats(read_ad_delivery(spark, tables_dir), ["total_revenue"])
    plan = _plan(one)
    assert "ReadSchema: struct<total_revenue:double>" in plan
    plan = _plan(delivery.id_hierarchy_conflicts(spark, tables_dir))
    assert "total_revenue" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_distinct_counts_scan_once(spark, tables_dir):
    plan = _plan(delivery.distinct_counts(spark, tables_dir), main_only=True)
    assert plan.count("FileScan parquet") == 1


@pytest.mark.parametrize("fn", [delivery.revenue_share_by_channel, delivery.grouped_reports, delivery.report_reconciliation])
def test_deduplication_runs_once(spark, tables_dir, fn):
    assert "ReusedExchange" in _plan(fn(spark, tables_dir))
