"""Forecast the ARR range for existing customers, treating each renewal as fully won or lost.

The expected value is exact. The range comes from a Monte Carlo simulation of the largest customers in each
region and renewal month. With thousands simulated individually, the remaining total can be approximated by
a normal distribution with its exact mean and variance, which bounds simulation cost as the customer base grows.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closeline import chart
from closeline.functions.expressions import literal, in_list
from closeline.functions.frames import conform_to_schema
from closeline.functions.joins import lookup_join
from closeline.functions.money import MONEY_TYPE, MONTHS_PER_YEAR, total
from closeline.operators.coverage import STANDARD_TERMS, RenewalTerms
from closeline.operators.subscriptions import get_latest_versions
from closeline.periods import Close
from closeline.sources.books import Books
from closeline.workspace import materialize

# With this many trials, the 5% quantile has a standard error of 0.3 percentage points in probability.
NUM_TRIALS = 5000

# Select top customers per hash bucket, because Spark only pushes rank limits up to 1,000 below the shuffle.
NUM_BUCKETS = 4
TOP_CUSTOMERS_PER_BUCKET = 1000

# Maximum renewals per contract through the end of next year.
MAX_RENEWALS = 2

ARR_RANGE_SCHEMA = """month_start date, region_id string, starting_arr_usd decimal(18,2), expected_arr double, p05_arr double,
    p95_arr double"""

_REGION_ROLLUP_SQL = f"explode(array(region_id, {literal(chart.ALL)}))"


def forecast_arr_range(
    books: Books,
    close: Close,
    terms: RenewalTerms = STANDARD_TERMS,
    num_trials: int = NUM_TRIALS,
    largest_per_lane: int = TOP_CUSTOMERS_PER_BUCKET,
) -> DataFrame:
    """Return closing ARR, expected ARR and 5%/95% quantiles by region (including 'ALL') and month through next year.

    Each known customer starts from its latest closing MRR, if positive, in that row's region or 'Unknown'.
    At each renewal it either churns permanently or renews with the uplift, independently of other customers,
    using the probabilities in `terms`. Random draws are hashes of the customer id, so results are deterministic.
    """
    horizon = close.rest_of_year.months + MONTHS_PER_YEAR
    contracts = materialize(_build_contracts(books, close, terms))
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(NUM_BUCKETS))
    rank_window = Window.partitionBy("region_id", "due", bucket).orderBy(
        F.desc("arr"), "customer_id"
    )
    ranked = contracts.filter("due IS NOT NULL").withColumn(
        "place", F.row_number().over(rank_window)
    )
    top_contracts = materialize(
        ranked.filter(f"place <= {largest_per_lane}").drop("place")
    )

    outcomes = _compute_moments(contracts, top_contracts, terms.uplift, horizon).join(
        _simulate_trials(top_contracts, terms.uplift, horizon, num_trials),
        ["region_id", "ahead"],
        "left",
    )
    trial_arr_sql = "coalesce(drawn + sqrt(other_variance) * surprise, 0) + other_mean"
    ranges = outcomes.groupBy(
        "region_id", "ahead", "starting_arr_usd", "expected_arr"
    ).agg(
        F.expr(
            f"percentile_disc(0.05) WITHIN GROUP (ORDER BY {trial_arr_sql}) AS p05_arr"
        ),
        F.expr(
            f"percentile_disc(0.95) WITHIN GROUP (ORDER BY {trial_arr_sql}) AS p95_arr"
        ),
    )
    return conform_to_schema(
        ranges.withColumn("month_start", F.add_months(F.lit(close.month), "ahead")),
        ARR_RANGE_SCHEMA,
    )


def _build_contracts(books: Books, close: Close, terms: RenewalTerms) -> DataFrame:
    """Return each customer's `arr`, renewal probability (`stay`) and months to next renewal (`due`, null if none)."""
    closing_subscriptions = books.subscriptions.filter(
        in_list("month_start", close.month)
    )
    balances = get_latest_versions(
        closing_subscriptions, "ending_mrr_usd", "region_id"
    ).filter("ending_mrr_usd > 0")
    months_to_renewal_sql = (
        f"pmod(renewal_month - {close.month.month} - 1, {MONTHS_PER_YEAR}) + 1"
    )
    return (
        lookup_join(
            balances,
            books.customers.select("customer_id", "segment", "renewal_month"),
            "customer_id",
        )
        .join(books.regions, "region_id", "left")
        .selectExpr(
            "customer_id",
            f"IF(region_name IS NULL, {literal(chart.UNKNOWN)}, region_id) AS region_id",
            f"CAST(ending_mrr_usd * {MONTHS_PER_YEAR} AS {MONEY_TYPE}) AS arr",
            f"double({terms.share_kept()}) AS stay",
            f"IF(renewal_month BETWEEN 1 AND {MONTHS_PER_YEAR}, {months_to_renewal_sql}, NULL) AS due",
        )
    )


def _compute_moments(
    contracts: DataFrame, top_contracts: DataFrame, uplift: Decimal, horizon: int
) -> DataFrame:
    """Compute total expected ARR, and the mean and variance excluding `top_contracts`, per region and month."""
    signed_contracts = contracts.withColumn("sign", F.lit(1)).unionByName(
        top_contracts.withColumn("sign", F.lit(-1))
    )
    cohorts = signed_contracts.groupBy("region_id", "due", "stay").agg(
        total("arr", "sign > 0").alias("arr"),
        total("sign * arr").alias("other_arr"),
        F.expr("sum(IF(sign > 0, arr * arr, -arr * arr)) AS other_squares"),
    )
    # Cast to decimal before summing so the result does not depend on summation order.
    return (
        cohorts.withColumn("region_id", F.expr(_REGION_ROLLUP_SQL))
        .withColumn("ahead", F.expr(f"explode(sequence(1, {horizon}))"))
        .selectExpr(
            "*",
            f"pow(stay, {_renewal_count_sql('ahead')}) AS chance",
            f"{_growth_factor_sql(uplift, 'ahead')} AS growth",
        )
        .groupBy("region_id", "ahead")
        .agg(
            total("arr").alias("starting_arr_usd"),
            F.expr(
                "double(sum(CAST(arr * growth * chance AS decimal(28,10)))) AS expected_arr"
            ),
            F.expr(
                "double(sum(CAST(other_arr * growth * chance AS decimal(28,10)))) AS other_mean"
            ),
            F.expr(
                "sum(CAST(other_squares * growth * growth * chance * (1 - chance) AS decimal(38,2))) AS other_variance"
            ),
        )
    )


def _simulate_trials(
    top_contracts: DataFrame, uplift: Decimal, horizon: int, num_trials: int
) -> DataFrame:
    """Return simulated ARR (`drawn`) and a standard normal sample (`surprise`) per region, month and trial."""
    # One draw determines all of a customer's renewals: it survives n renewals if the draw is below `stay` ** n.
    retained_cents_exprs = [
        f"sum(IF(luck < {' * '.join(['1', *['stay'] * num_renewals])}, cents, 0))"
        for num_renewals in range(MAX_RENEWALS + 1)
    ]
    monthly_mills_exprs = [
        f"sum(bigint(rint(10 * surviving[{_renewal_count_sql(str(months_ahead))}] * {_growth_factor_sql(uplift, str(months_ahead))})))"
        for months_ahead in range(1, horizon + 1)
    ]
    return (
        top_contracts.repartition(
            top_contracts.sparkSession.sparkContext.defaultParallelism,
            "region_id",
            "due",
        )
        .selectExpr(
            "*",
            "bigint(arr * 100) AS cents",
            f"explode(sequence(1, {num_trials})) AS trial",
        )
        .withColumn("luck", F.expr(_seeded_uniform_sql("customer_id, trial")))
        .groupBy("region_id", "due", "trial")
        .agg(F.expr(f"array({', '.join(retained_cents_exprs)}) AS surviving"))
        .withColumn("region_id", F.expr(_REGION_ROLLUP_SQL))
        .groupBy("region_id", "trial")
        .agg(F.expr(f"array({', '.join(monthly_mills_exprs)}) AS months"))
        .selectExpr("region_id", "trial", "posexplode(months) AS (at, mills)")
        .selectExpr(
            "region_id",
            "at + 1 AS ahead",
            "mills / 1000 AS drawn",
            f"sqrt(-2 * ln(1 - {_seeded_uniform_sql('trial, 1')})) * cos(2 * pi() * {_seeded_uniform_sql('trial, 2')}) AS surprise",
        )
    )


def _renewal_count_sql(months_ahead: str) -> str:
    return f"coalesce(int(({months_ahead} - due + {MONTHS_PER_YEAR}) div {MONTHS_PER_YEAR}), 0)"


def _growth_factor_sql(uplift: Decimal, months_ahead: str) -> str:
    return f"pow({literal(1 + uplift)}, {_renewal_count_sql(months_ahead)})"


def _seeded_uniform_sql(seed: str) -> str:
    """Return SQL for a uniform value in [0, 1) determined only by the `seed` expressions."""
    return f"(shiftrightunsigned(xxhash64({seed}), 11) / {2**53}D)"
