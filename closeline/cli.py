"""Run any report or job from the command line: `python -m closeline NAME --source FOLDER`."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closeline import reports
from closeline.periods import DEFAULT_CLOSE, Close, FiscalCalendar
from closeline.plans import (
    cash_receipts,
    clean_books,
    customer_layout,
    derivations,
    duplicate_customers,
    enforced_load,
    forecasts,
    incremental,
    publishing,
    review,
    source_audit,
    typed_load,
)
from closeline.session import build_session
from closeline.sources.delivery import CSV_OPTIONS
from closeline.sources.stored import StoredTable
from closeline.streaming import actuals, recurring, sessions
from closeline.workspace import discard_materialized

REPORTS = dict(inspect.getmembers(reports, inspect.isfunction))
JOBS = {
    job.__name__: job
    for job in (
        review.month_end_review,
        typed_load.load_csv_delivery,
        enforced_load.load_enforcing_links,
        source_audit.run_source_audit,
        clean_books.rebuild_clean_books,
        duplicate_customers.find_duplicate_customers,
        customer_layout.bucket_by_customer,
        publishing.export_extracts,
        cash_receipts.apply_cash_receipts,
        derivations.rebuild_mrr_movements,
        derivations.rebuild_ratable_revenue,
        derivations.rebuild_invoice_status,
        derivations.build_budget,
        derivations.build_forecast,
        forecasts.reconcile_forecasts,
        incremental.upsert_invoices,
        incremental.track_restatements,
        incremental.refresh_actuals,
        actuals.replay_running_actuals,
        actuals.replay_budget_overruns,
        recurring.replay_arr_bridge,
        recurring.replay_revenue_tie_out,
        sessions.replay_posting_sessions,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    command_kwargs = {}
    if "close" in args:
        try:
            command_kwargs["close"] = Close(
                args.close, args.history_start, FiscalCalendar(args.year_starts)
            )
        except ValueError as error:
            parser.error(str(error))

    spark = build_session(args.master)
    try:
        _run_command(spark, args, command_kwargs).show(args.show, truncate=False)
    finally:
        discard_materialized(spark)


def _run_command(
    spark: SparkSession, args: argparse.Namespace, command_kwargs: dict
) -> DataFrame:
    if args.name in JOBS:
        return JOBS[args.name](spark, args.source, args.output, **command_kwargs)
    report_df = REPORTS[args.name](spark, args.source, **command_kwargs)
    if not args.output:
        return report_df
    format_options = CSV_OPTIONS if args.format == "csv" else {}
    table = StoredTable(
        spark,
        f"{args.output}/{args.name}",
        file_format=args.format,
        options=format_options,
    )
    print("Stored in", *table.replace(report_df).locations())
    return table.read()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="closeline",
        description="Month-end close, reporting and planning on Spark.",
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, func in {**JOBS, **REPORTS}.items():
        description = inspect.getdoc(func)
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            func,
        )
    return parser


def _add_options(
    parser: argparse.ArgumentParser, func: Callable[..., DataFrame]
) -> None:
    parameters = inspect.signature(func).parameters
    parser.add_argument(
        "--source", required=True, help="folder that holds the source tables"
    )
    parser.add_argument(
        "--output",
        required="output" in parameters,
        help="folder to store the results in",
    )
    if "output" not in parameters:
        parser.add_argument(
            "--format",
            choices=("parquet", "csv"),
            default="parquet",
            help="format of the output",
        )
    if "close" in parameters:
        parser.add_argument(
            "--close",
            type=date.fromisoformat,
            default=DEFAULT_CLOSE.day,
            help="last closed day",
        )
        parser.add_argument(
            "--history-start",
            type=date.fromisoformat,
            default=DEFAULT_CLOSE.history_start,
            help="first day on record",
        )
        parser.add_argument(
            "--year-starts",
            type=int,
            default=1,
            metavar="MONTH",
            help="first fiscal month, 1 to 12",
        )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to print"
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not give one"
    )
