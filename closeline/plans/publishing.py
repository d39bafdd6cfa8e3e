"""Publish reports as SQL views for analysts and as CSV extracts for dashboards."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from closeline.functions.expressions import literal
from closeline.functions.frames import union_by_name
from closeline.functions.money import MONEY_TYPE
from closeline.operators import (
    controls,
    customers,
    kpi,
    pnl,
    projects,
    receivables,
    subscriptions,
    variance,
    workforce,
)
from closeline.periods import DEFAULT_CLOSE, Close
from closeline.sources.books import Books
from closeline.sources.extracts import write_extract
from closeline.workspace import run_concurrently, materialize, generate_temp_path

VIEW_PREFIX = "v_"


class Publication(NamedTuple):
    """A report builder and the column summed as a control total, so consumers can verify completeness."""

    build: Callable[[], DataFrame]
    control_column: str


def build_reporting_views(
    books: Books, close: Close, aggregated_books: Books | None = None
) -> dict[str, Publication]:
    """Return the definitions of the nine management reporting views.

    The three views that only need the output of `pnl.aggregate_by_codes` read `aggregated_books` if provided.
    """
    aggregated_books = aggregated_books or books
    return {
        "scenario_pnl_detail": Publication(
            lambda: pnl.build_scenario_detail(books), "amount_usd"
        ),
        "monthly_pnl": Publication(
            lambda: pnl.build_monthly_statement(aggregated_books),
            "operating_income_usd",
        ),
        "arr_bridge_monthly": Publication(
            lambda: subscriptions.arr_bridge(books), "ending_arr_usd"
        ),
        "monthly_kpi": Publication(
            lambda: kpi.compute_monthly_kpis(aggregated_books), "total_revenue_usd"
        ),
        "customer_revenue_monthly": Publication(
            lambda: customers.compute_monthly_revenue(books), "total_revenue_usd"
        ),
        "project_margin": Publication(
            lambda: projects.compute_margins(books), "gross_profit_usd"
        ),
        "headcount_utilization": Publication(
            lambda: workforce.summarize_staffing(books), "personnel_cost_usd"
        ),
        "ar_aging": Publication(
            lambda: receivables.compute_aging(books), "outstanding_usd"
        ),
        "variance_ytd": Publication(
            lambda: variance.by_line(aggregated_books, close.year_to_date),
            "favorable_variance_usd",
        ),
    }


def build_dashboard_extracts(books: Books, close: Close) -> dict[str, Publication]:
    """Return the definitions of the seven flat extracts that feed the management dashboard."""
    code_totals = pnl.aggregate_by_codes(books)
    aggregated_books = books.with_tables(
        dict(
            zip(
                code_totals,
                run_concurrently(books.spark, materialize, code_totals.values()),
            )
        )
    )
    views = build_reporting_views(books, close, aggregated_books)
    return {
        "quality_checks": Publication(
            lambda: controls.evaluate_controls(books), "difference"
        ),
        "monthly_pnl": Publication(views["monthly_pnl"].build, "total_revenue_usd"),
        "arr_bridge": views["arr_bridge_monthly"],
        "monthly_kpi": Publication(views["monthly_kpi"].build, "adjusted_ebitda_usd"),
        "ar_aging": views["ar_aging"],
        "variance_ytd": views["variance_ytd"],
        "customer_ttm": Publication(
            lambda: customers.rank_customers(
                books, customers.compute_period_revenue(books, close.trailing())
            ),
            "total_revenue_usd",
        ),
    }


def publish_views(
    spark: SparkSession, source: str, close: Close = DEFAULT_CLOSE
) -> DataFrame:
    """Create or replace each reporting view as a session-scoped temp view named `v_<name>`.

    Returns each view's row count, column count and control total, computed by querying the registered view.
    """
    books = Books.open(spark, source)
    views = {
        VIEW_PREFIX + name: view
        for name, view in build_reporting_views(books, close).items()
    }

    def register_view(name: str) -> DataFrame:
        views[name].build().createOrReplaceTempView(name)
        return spark.table(name)

    return _summarize_publications(
        "view_name", views, run_concurrently(spark, register_view, views)
    )


def export_extracts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    close: Close = DEFAULT_CLOSE,
) -> DataFrame:
    """Write each dashboard extract as a directory of CSV files with headers, overwriting the previous export.

    Each extract has the stable path `<output>/<name>`, where any CSV reader sees only its current rows.
    Returns each extract's row count, column count and control total, read back from the written files.
    """
    output = output or generate_temp_path(spark, "extracts")
    extracts = build_dashboard_extracts(Books.open(spark, source), close)

    def export_extract(name: str) -> DataFrame:
        return write_extract(extracts[name].build(), f"{output}/{name}")

    return _summarize_publications(
        "extract_name", extracts, run_concurrently(spark, export_extract, extracts)
    )


def _summarize_publications(
    name_column: str,
    publications: Mapping[str, Publication],
    published_dfs: list[DataFrame],
) -> DataFrame:
    return union_by_name(
        df.selectExpr(
            f"{literal(name)} AS {name_column}",
            f"{len(df.columns)} AS column_count",
            "count(*) AS row_count",
            f"CAST(coalesce(sum({publication.control_column}), 0) AS {MONEY_TYPE}) AS control_total",
        )
        for (name, publication), df in zip(publications.items(), published_dfs)
    )
