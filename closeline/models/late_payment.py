"""Predict the risk that an invoice is paid after its due date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeline.chart import SERVICES_STREAM
from closeline.functions.expressions import literal
from closeline.functions.joins import lookup_join
from closeline.models import logistic
from closeline.operators.receivables import current_invoices
from closeline.sources.books import Books
from closeline.workspace import materialize

FEATURES = {**logistic.CUSTOMER_FEATURES, "services_invoice": "for_services"}

# Prior standard deviation of the region and customer random effects, in log-odds.
RANDOM_EFFECT_STDDEV = 0.6


def score_late_payment_risk(books: Books, cutoff_date: date) -> DataFrame:
    """Return the late payment probability of each invoice issued on or after `cutoff_date`, and its outcome once due.

    Training uses only invoices both issued and due before `cutoff_date`. A logistic regression on
    customer attributes is fitted first, then adjusted with region and customer random effects.
    Groups with more payment history receive less shrinkage.
    """
    columns = (
        "customer_id",
        "invoice_type",
        "issue_date",
        "due_date",
        "paid_date",
        "invoice_amount_usd",
        "as_of_date",
    )
    invoices = current_invoices(books.invoices, *columns).selectExpr(
        "*",
        f"invoice_type <=> {literal(SERVICES_STREAM)} AS for_services",
        "IF(due_date < as_of_date, paid_date IS NULL OR paid_date > due_date, NULL) AS paid_late",
    )
    customer_attributes = books.customers.select(
        "customer_id", "region_id", "credit_risk_tier", "segment", "billing_cadence"
    )
    training_df = materialize(
        invoices.filter(
            f"issue_date < {literal(cutoff_date)} AND due_date < {literal(cutoff_date)} AND paid_late IS NOT NULL"
        )
        .groupBy("customer_id", "for_services", "paid_late")
        .agg(F.expr("count(*) AS invoices"))
        .join(customer_attributes, "customer_id", "left")
    )

    log_odds = logistic.fit(
        training_df, FEATURES, "paid_late", weight="invoices"
    ).log_odds()
    region_effects = materialize(
        _estimate_random_effects(training_df, "region_id", log_odds)
    )
    log_odds += " + coalesce(region_id_habit, 0)"
    customer_effects = _estimate_random_effects(
        lookup_join(training_df, region_effects, "region_id", "left"),
        "customer_id",
        log_odds,
    )
    log_odds += " + coalesce(customer_id_habit, 0)"

    profiles = materialize(
        lookup_join(customer_attributes, region_effects, "region_id", "left").join(
            customer_effects, "customer_id", "full"
        )
    )
    return lookup_join(
        invoices.filter(f"issue_date >= {literal(cutoff_date)}"),
        profiles,
        "customer_id",
        "left",
    ).selectExpr(
        "invoice_id",
        "customer_id",
        "invoice_amount_usd",
        "paid_late",
        f"{logistic.sigmoid_sql(log_odds)} AS late_probability",
    )


def _estimate_random_effects(
    training_df: DataFrame, group_key: str, log_odds: str
) -> DataFrame:
    """Estimate each group's random intercept in log-odds, using one Newton step from zero under a normal prior."""
    gradient = "sum(invoices * (int(paid_late) - expected))"
    information = f"sum(invoices * expected * (1 - expected)) + {literal(1 / RANDOM_EFFECT_STDDEV**2)}"
    return (
        training_df.withColumn("expected", F.expr(logistic.sigmoid_sql(log_odds)))
        .groupBy(group_key)
        .agg(F.expr(f"{gradient} / ({information}) AS {group_key}_habit"))
    )
