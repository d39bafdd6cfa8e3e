"""Predict twelve-month churn risk for each paying customer."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeline.functions.expressions import literal, month_diff, in_list
from closeline.functions.frames import conform_to_schema
from closeline.functions.money import MONTHS_PER_YEAR
from closeline.models import logistic
from closeline.operators.subscriptions import get_latest_versions
from closeline.periods import Close, Period, add_months
from closeline.sources.books import Books
from closeline.workspace import run_concurrently, materialize

HORIZON_MONTHS = 12
MONTHS_BETWEEN_EXAMPLES = 6

FEATURES = {
    **logistic.CUSTOMER_FEATURES,
    "size": "ln(double(balance))",
    "tenure": f"ln(1 + {month_diff('joined', 'as_of_month')})",
    "recent_contractions": "contractions",
    "recent_expansions": "expansions",
    "has_left_before": "lapses > 0",
}

SCORES_SCHEMA = "as_of_month date, customer_id string, arr_usd decimal(18,2), churned boolean, churn_probability double"


def score_churn_risk(
    books: Books, close: Close, months_between_examples: int = MONTHS_BETWEEN_EXAMPLES
) -> DataFrame:
    """Return churn probabilities as of the close, plus those from a year earlier with their observed outcomes.

    The earlier scores are a backtest. A separate model is trained for each date, using only
    historical customer snapshots whose labels were known by that date.

    `months_between_examples` limits the training set size by setting the interval between training
    snapshots; 1 uses every month. Features and scores always cover every month and customer.
    """
    if months_between_examples < 1:
        raise ValueError("months_between_examples must be at least 1")
    # Downweight snapshots with overlapping horizons, since they are not independent observations.
    weight = min(months_between_examples / HORIZON_MONTHS, 1.0)
    scoring_months = (add_months(close.month, -HORIZON_MONTHS), close.month)
    training_months = {
        as_of: get_training_months(close, as_of, months_between_examples)
        for as_of in scoring_months
    }
    snapshots = materialize(
        _build_snapshots(
            books, close, sorted(set(scoring_months).union(*training_months.values()))
        )
    )

    def fit_log_odds_clause(as_of: date) -> str:
        examples = snapshots.filter(in_list("as_of_month", *training_months[as_of]))
        model = logistic.fit(examples, FEATURES, "churned", weight=literal(weight))
        return f"WHEN {literal(as_of)} THEN {model.log_odds()}"

    log_odds = f"CASE as_of_month {' '.join(run_concurrently(books.spark, fit_log_odds_clause, scoring_months))} END"
    scores = snapshots.filter(in_list("as_of_month", *scoring_months)).selectExpr(
        "*",
        f"balance * {MONTHS_PER_YEAR} AS arr_usd",
        f"{logistic.sigmoid_sql(log_odds)} AS churn_probability",
    )
    return conform_to_schema(scores, SCORES_SCHEMA)


def get_training_months(close: Close, as_of: date, step_months: int) -> list[date]:
    """Return training months, stepping back from the latest with a known label at `as_of` to the start of history."""
    months = [add_months(as_of, -HORIZON_MONTHS)]
    while (
        earlier_month := add_months(months[-1], -step_months)
    ) >= close.history_start:
        months.append(earlier_month)
    return months


def _build_snapshots(books: Books, close: Close, months: Collection[date]) -> DataFrame:
    """Build point-in-time features for each month's paying customers, with churn labels where known."""
    mrr_columns = (
        "ending_mrr_usd",
        "expansion_mrr_usd",
        "contraction_mrr_usd",
        "churn_mrr_usd",
    )
    subscriptions = get_latest_versions(
        books.subscriptions.filter(f"month_start <= {literal(close.month)}"),
        *mrr_columns,
    )

    def snapshot_struct_sql(month: date) -> str:
        label_month = add_months(month, HORIZON_MONTHS)
        in_trailing_year = Period(add_months(month, -11), month).covers()
        is_retained = f"bool_or({in_list('month_start', label_month)} AND (ending_mrr_usd > 0) IS TRUE)"
        return f"""struct(
            {literal(month)} AS as_of_month,
            max(ending_mrr_usd) FILTER (WHERE {in_list("month_start", month)}) AS balance,
            count_if(contraction_mrr_usd > 0 AND {in_trailing_year}) AS contractions,
            count_if(expansion_mrr_usd > 0 AND {in_trailing_year}) AS expansions,
            count_if(churn_mrr_usd > 0 AND month_start <= {literal(month)}) AS lapses,
            NOT {is_retained if label_month <= close.month else "NULL"} AS churned)"""

    attribute_columns = ("credit_risk_tier", "segment", "billing_cadence")
    return (
        subscriptions.groupBy("customer_id")
        .agg(
            F.expr("min(month_start) AS first_seen"),
            F.expr(
                f"array({', '.join(map(snapshot_struct_sql, months))}) AS snapshots"
            ),
        )
        .join(books.customers, "customer_id", "left")
        .selectExpr(
            "customer_id",
            *attribute_columns,
            "least(contract_start_month, first_seen) AS joined",
            "inline(snapshots)",
        )
        .filter("balance > 0")
    )
