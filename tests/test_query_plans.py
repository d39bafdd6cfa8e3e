"""Test the physical plan properties that determine whether reports scale to very large datasets."""

import re
import shutil

import pytest

from closeline.cli import REPORTS
from closeline.plans.review import month_end_review
from closeline.plans.source_audit import run_source_audit
from closeline.workspace import run_concurrently
from tests.comparing import get_physical_plan


def find_table_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


@pytest.fixture(scope="module")
def plans(shuffling_spark, data_dir) -> dict[str, str]:
    shuffling_spark.conf.set("spark.sql.maxMetadataStringLength", "2000")

    def get_report_plan(name: str) -> str:
        return get_physical_plan(REPORTS[name](shuffling_spark, f"{data_dir}/sf0.001"))

    return dict(
        zip(REPORTS, run_concurrently(shuffling_spark, get_report_plan, REPORTS))
    )


def test_reports_avoid_python_udfs_and_joins_without_keys(plans):
    slow_operator_pattern = re.compile(
        "EvalPython|InPandas|InArrow|CartesianProduct|BroadcastNestedLoopJoin"
    )
    assert [
        name for name, plan in plans.items() if slow_operator_pattern.search(plan)
    ] == []


def test_reports_do_not_force_broadcast_of_unbounded_tables(plans):
    unbounded_broadcast_pattern = re.compile(
        r"BroadcastHashJoin \[(customer|project|invoice|employee|entry)_id"
    )
    assert [
        name for name, plan in plans.items() if unbounded_broadcast_pattern.search(plan)
    ] == []


def test_detail_view_does_not_shuffle(plans):
    assert "Exchange hashpartitioning" not in plans["scenario_pnl_detail"]


@pytest.mark.parametrize(
    "name",
    [
        "pnl_scenario_comparison",
        "variance_ytd",
        "report_dso",
        "report_executive_snapshot",
    ],
)
def test_ledger_is_scanned_once_with_filter_pushdown_and_column_pruning(plans, name):
    (scan,) = find_table_scans(plans[name], "fact_gl_actuals")
    assert "GreaterThanOrEqual(month_start" in scan
    assert "memo" not in scan and "customer_id" not in scan


@pytest.mark.parametrize(
    "name", ["customer_concentration", "arr_bridge_trend", "report_segment_mix"]
)
def test_period_filters_are_pushed_down_to_subscription_scan(plans, name):
    scans = find_table_scans(plans[name], "fact_subscription_mrr")
    assert scans and all("GreaterThanOrEqual(month_start" in scan for scan in scans)


def test_actual_kpis_do_not_scan_plan_table(plans):
    assert find_table_scans(plans["monthly_kpi"], "fact_plan") == []


@pytest.mark.parametrize(
    ("name", "bound"),
    [
        ("range_utilization", "LessThan(bench_hours"),
        ("range_headcount_fte", "GreaterThan(fte"),
    ],
)
def test_constant_bounds_are_pushed_down(plans, name, bound):
    assert bound in plans[name].partition("PushedFilters")[2]


def count_executed_scans(spark, path: str) -> int:
    """Count the scans of `path` that actually produced rows, across all queries run so far in this session."""
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    as_java = getattr(spark._jvm, "scala.jdk.javaapi.CollectionConverters").asJava
    status_store = spark._jsparkSession.sharedState().statusStore()
    accumulator_ids = set()
    for execution in as_java(status_store.executionsList()):
        if path in execution.physicalPlanDescription():
            reported_ids = (
                status_store.executionMetrics(execution.executionId())
                .keySet()
                .mkString(" ")
                .split()
            )
            for node in as_java(
                status_store.planGraph(execution.executionId()).allNodes()
            ):
                if node.name().startswith("Scan") and path in node.desc():
                    output_rows_metric = next(
                        metric
                        for metric in as_java(node.metrics())
                        if metric.name() == "number of output rows"
                    )
                    accumulator_ids |= {str(output_rows_metric.accumulatorId())} & set(
                        reported_ids
                    )
    return len(accumulator_ids)


@pytest.mark.parametrize(
    ("job", "table", "scans"),
    [
        # Duplicate key check, column profile, five-row sample, and two foreign key passes when nothing is broadcast.
        (run_source_audit, "fact_gl_actuals", 5),
        # The audit scans, the detail view, and the aggregates shared by all statements and reconciliations.
        (month_end_review, "fact_gl_actuals", 7),
        (REPORTS["duplicate_posting_suspects"], "fact_gl_actuals", 1),
        (REPORTS["customer_revenue_monthly"], "fact_project_financials", 1),
        # One scan for the data and one to sample customer IDs.
        (REPORTS["customer_revenue_monthly"], "fact_subscription_mrr", 2),
        (REPORTS["derive_labor_allocation"], "fact_project_financials", 1),
    ],
)
def test_large_fact_tables_have_no_redundant_scans(
    shuffling_spark, data_dir, tmp_path, job, table, scans
):
    shuffling_spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    source_dir = shutil.copytree(f"{data_dir}/sf0.001", f"{tmp_path}/books")
    job(shuffling_spark, source_dir).collect()
    assert (
        count_executed_scans(shuffling_spark, f"{source_dir}/{table}.parquet") == scans
    )
