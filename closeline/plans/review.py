"""End-to-end pipeline for the monthly finance review, from source tables to stored outputs."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from closeline import files
from closeline.functions.expressions import literal
from closeline.functions.frames import union_by_name
from closeline.operators import (
    controls,
    customers,
    pnl,
    projects,
    receivables,
    subscriptions,
    validation,
    variance,
    workforce,
)
from closeline.periods import DEFAULT_CLOSE, Close
from closeline.plans.publishing import VIEW_PREFIX, build_reporting_views
from closeline.plans.source_audit import audit_sources
from closeline.sources.books import Books, resolve_table_path
from closeline.sources.schema import TABLES, Table
from closeline.sources.stored import StoredTable
from closeline.workspace import run_concurrently, generate_temp_path


class ReviewOutput(NamedTuple):
    """An output table of the review. For check reports, `has_failed` is a SQL predicate matching failed checks."""

    stage: str
    name: str
    build: Callable[[], DataFrame]
    has_failed: str | None = None


def month_end_review(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    close: Close = DEFAULT_CLOSE,
    resume: bool = True,
) -> DataFrame:
    """Audit the sources, evaluate the close controls, and build the reporting views and management analyses.

    Each output is written to `<output>/<name>`, and the views are also registered as `v_<name>` temp views.
    Audit findings and failed controls do not fail the job. With `resume`, outputs already written for
    the same close, chart and source files are reused, so an interrupted run continues where it stopped.
    Returns one row per output with its stage, row count and, for check reports, number of failed checks.
    """
    output = output or generate_temp_path(spark, "review")
    books = Books.open(spark, source)
    audit_dir = f"{output}/audit_papers"
    input_fingerprint = _describe_inputs(books, source, close)

    def write_output(review_output: ReviewOutput) -> tuple[str, DataFrame]:
        table = StoredTable(spark, f"{output}/{review_output.name}")
        if not resume or table.progress() != input_fingerprint:
            table.replace(review_output.build(), progress=input_fingerprint)
        return review_output.name, table.read()

    def write_totals(table: Table) -> tuple[Table, DataFrame]:
        return (
            table,
            write_output(
                ReviewOutput(
                    "totals", f"totals/{table.name}", lambda: code_totals[table]
                )
            )[1],
        )

    code_totals = pnl.aggregate_by_codes(books)
    aggregated_books = books.with_tables(
        dict(run_concurrently(spark, write_totals, code_totals))
    )
    view_outputs = [
        ReviewOutput("views", name, view.build)
        for name, view in build_reporting_views(books, close, aggregated_books).items()
    ]
    audit_outputs = _build_audit_outputs(books, audit_dir)
    stored_dfs = dict(
        run_concurrently(spark, write_output, [*audit_outputs, *view_outputs])
    )
    for view in view_outputs:
        stored_dfs[view.name].createOrReplaceTempView(VIEW_PREFIX + view.name)

    # The controls depend on the audit findings, and the analyses depend on the views.
    controls_output = _build_controls_output(aggregated_books, audit_dir)
    analysis_outputs = _build_analysis_outputs(books, close, stored_dfs)
    stored_dfs.update(
        run_concurrently(spark, write_output, [controls_output, *analysis_outputs])
    )
    return _summarize_outputs(
        [*audit_outputs, controls_output, *view_outputs, *analysis_outputs], stored_dfs
    )


def _build_audit_outputs(books: Books, audit_dir: str) -> list[ReviewOutput]:
    return [
        ReviewOutput(
            "audit", "source_audit_report", lambda: audit_sources(books, audit_dir)
        ),
        ReviewOutput(
            "audit",
            "validation_report",
            lambda: validation.check_identities(books),
            "failing_rows > 0",
        ),
    ]


def _build_controls_output(books: Books, audit_dir: str) -> ReviewOutput:
    def build_control_report() -> DataFrame:
        return controls.evaluate_controls(
            books,
            violations=StoredTable(books.spark, f"{audit_dir}/broken_links").read(),
        )

    return ReviewOutput(
        "controls", "close_control_report", build_control_report, "status = 'FAIL'"
    )


def _build_analysis_outputs(
    books: Books, close: Close, views: Mapping[str, DataFrame]
) -> list[ReviewOutput]:
    """Define the seven management analyses, which read the stored views to avoid rescanning the fact tables."""
    prior_year_start = close.plan_year.year_before.first
    builders = {
        "pnl_scenario_comparison": lambda: pnl.compare_scenarios(
            views["monthly_pnl"], close.plan_year.first
        ),
        "variance_ranking": lambda: variance.rank_variances(views["variance_ytd"]),
        "arr_bridge_trend": lambda: subscriptions.get_bridge_trend(
            views["arr_bridge_monthly"], prior_year_start
        ),
        "customer_concentration": lambda: customers.compute_concentration(
            customers.sum_monthly_revenue(
                views["customer_revenue_monthly"], close.trailing()
            )
        ),
        "project_margin_exceptions": lambda: projects.find_margin_exceptions(
            views["project_margin"]
        ),
        "headcount_trend": lambda: workforce.compute_staffing_trend(
            views["headcount_utilization"], books.chart, prior_year_start
        ),
        "ar_aging_summary": lambda: receivables.summarize_aging(views["ar_aging"]),
    }
    return [ReviewOutput("analyses", name, build) for name, build in builders.items()]


def _summarize_outputs(
    outputs: Sequence[ReviewOutput], stored_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    return union_by_name(
        stored_dfs[name].selectExpr(
            f"{literal(stage)} AS stage",
            f"{literal(name)} AS output_name",
            "count(*) AS row_count",
            *([f"count_if({has_failed}) AS failed_checks"] if has_failed else []),
        )
        for stage, name, _, has_failed in outputs
    )


def _describe_inputs(books: Books, source: str, close: Close) -> dict:
    """Fingerprint all inputs: the close, the chart, and each table's path, file count, size and modification time."""
    paths = [resolve_table_path(books.spark, source, table) for table in TABLES]
    return {
        "close": repr(close),
        "chart": repr(books.chart),
        "tables": {
            path: files.get_path_stats(books.spark, path)._asdict() for path in paths
        },
    }
