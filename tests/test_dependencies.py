from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from closeline import Books, crosscheck, reports
from closeline.functions import majorities
from closeline.operators import dependencies
from closeline.sources import schema
from tests.awkward_books import generate_edge_case_rows
from tests.comparing import (
    assert_same_rows,
    connect_duckdb,
    measure_shuffle_rows,
    collect_sorted,
)


def find_minimal_rules_brute_force(
    table_name: str,
    records: list[dict],
    columns: list[str],
    max_determinant: int,
    tolerance: Fraction,
) -> list:
    """Find minimal functional dependencies by checking every candidate rule against all distinct rows."""
    rows = list({tuple(record.values()): record for record in records}.values())
    column_values = {column: [row[column] for row in rows] for column in columns}
    valid_rules = {}
    for determinant in (
        subset
        for length in range(max_determinant + 1)
        for subset in combinations(columns, length)
        if rows
    ):
        for dependent in set(columns) - set(determinant):
            counts = Counter(
                zip(*(column_values[column] for column in (*determinant, dependent)))
            )
            mode_counts = {
                values[:-1]: count for values, count in reversed(counts.most_common())
            }
            if (
                violation_count := len(rows) - sum(mode_counts.values())
            ) <= tolerance * len(rows):
                valid_rules[determinant, dependent] = violation_count
    return [
        (table_name, ",".join(determinant), dependent, violation_count, len(rows))
        for (determinant, dependent), violation_count in valid_rules.items()
        if not any(
            set(other_determinant) < set(determinant)
            for other_determinant, other_dependent in valid_rules
            if other_dependent == dependent
        )
    ]


@pytest.mark.parametrize("kind", ["realistic", "awkward"])
def test_discovered_dependencies_match_brute_force(spark, source, data_dir, kind):
    source_dir = (
        f"{data_dir}/sf0.001"
        if kind == "realistic"
        else source(**generate_edge_case_rows(seed=4) | {"utilization": []})
    )
    expected = []
    for table in schema.TABLES:
        records = pq.read_table(f"{source_dir}/{table.name}.parquet").to_pylist()
        expected += find_minimal_rules_brute_force(
            table.name,
            records,
            dependencies.get_candidate_columns(table),
            2,
            Fraction(1, 100),
        )
    assert_same_rows(
        reports.discovered_dependencies(spark, source_dir).collect(), expected
    )


def test_wide_rules_are_exact_at_tolerance_boundary_and_most_candidates_are_pruned(
    spark, monkeypatch
):
    df = spark.range(1000).selectExpr(
        "id",
        "id % 2 AS a",
        "nullif(id % 3, 0) AS b",
        "id % 5 AS c",
        "id % 30 + int(id < 10) AS just_within",
        "id % 30 + int(id > 988) AS just_beyond",
    )
    rule_counts = []
    original_tallies = dependencies._tallies
    monkeypatch.setattr(
        dependencies,
        "_tallies",
        lambda *args: rule_counts.append(len(args[2])) or original_tallies(*args),
    )
    actual = dependencies.discover_dependencies(
        {"t": (df, df.columns)}, max_determinant=3
    ).collect()
    assert_same_rows(
        actual,
        find_minimal_rules_brute_force(
            "t", df.toArrow().to_pylist(), df.columns, 3, Fraction(1, 100)
        ),
    )
    assert [
        (row.dependent, row.violating_rows)
        for row in actual
        if row.determinant == "a,b,c"
    ] == [("just_within", 10)]
    screened_count = sum(rule_counts[1::2])
    fully_evaluated_count = sum(rule_counts[2::2])
    assert fully_evaluated_count < screened_count / 3


def test_find_violations_returns_rows_with_expected_value(spark):
    rows = [
        (1, "A", "x"),
        (2, "A", "x"),
        *[(3, "A", None)] * 2,
        (4, None, "q"),
        (5, None, "p"),
        (6, "B", "z"),
    ]
    df = spark.createDataFrame(rows, "id int, account string, line string")
    assert collect_sorted(dependencies.find_violations(df, ["account"], "line")) == [
        (3, "A", None, "x"),
        (4, None, "q", "p"),
    ]
    assert collect_sorted(dependencies.find_violations(df, [], "account"), "id") == [
        4,
        5,
        6,
    ]


def test_list_exceptions_reports_row_key_and_majority_value(either_spark, source):
    ledger = [
        {"entry_id": n, "project_id": f"P{n % 2}", "region_id": f"R{n % 2 + 1}0"}
        for n in range(200)
    ]
    miscoded_row = {"entry_id": 900, "project_id": "P0", "region_id": None}
    books = Books.open(
        either_spark, source(ledger=[*ledger, miscoded_row, miscoded_row])
    )
    rules_df = dependencies.discover_dependencies(
        {schema.LEDGER.name: (books.ledger, ["project_id", "region_id"])},
        max_determinant=1,
    )
    assert collect_sorted(dependencies.list_exceptions(books, rules_df)) == [
        ("fact_gl_actuals", "900", "project_id", "region_id", None, "R10", 100)
    ]


def test_discovery_does_not_shuffle_once_per_rule(spark):
    # Every rule with a sparse dependent column narrowly fails, with violations in 3% of rows.
    dense_exprs = [f"pmod(hash(id, {n}), 50) AS dense_{n}" for n in range(6)]
    sparse_exprs = [
        f"IF(pmod(hash(id, {n}), 100) < 3, id, NULL) AS sparse_{n}"
        for n in range(6, 10)
    ]
    df = spark.range(20_000, numPartitions=1).selectExpr(*dense_exprs, *sparse_exprs)
    actual, shuffle_row_count = measure_shuffle_rows(
        spark,
        lambda: dependencies.discover_dependencies({"t": (df, df.columns)}).collect(),
    )
    assert actual == [] and shuffle_row_count < 3 * 20_000


@pytest.fixture
def small_blocks(spark, monkeypatch):
    """Return a session where a few hundred rows span many blocks and include both frequent and rare values."""
    monkeypatch.setattr(dependencies, "FREQUENT_ROWS", 20)
    monkeypatch.setattr(dependencies, "FEW_GROUPS", 6)
    monkeypatch.setattr(majorities, "BLOCK_ROWS", 30)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


def make_miscoded_ledger() -> list[dict]:
    """Build ledger rows where customer determines region, with a few violations.

    A frequent, a null and a rare customer each have one miscoded row. Two other customers have tied regions.
    """
    customers = [*["C0"] * 150, *[None] * 150, *(f"K{n % 100}" for n in range(500))]
    valid_pairs = [
        (customer, f"R{sum(map(ord, customer or '')) % 3}") for customer in customers
    ]
    conflicting_pairs = [
        ("C0", None),
        (None, "R9"),
        ("K7", ""),
        ("T1", "é"),
        ("T1", "z"),
        ("T2", ""),
        ("T2", None),
    ]
    return [
        {
            "entry_id": n,
            "customer_id": customer,
            "region_id": region,
            "account_id": f"A{n % 2}",
            "entry_type": entry_type,
        }
        for n, (customer, region) in enumerate(valid_pairs + conflicting_pairs)
        for entry_type in ["Odd" if n == 5 else f"T{n % 2}"] * (1 + (n % 50 == 0))
    ]


def test_rules_are_exact_for_frequent_and_rare_values_across_blocks(
    small_blocks, source
):
    df = Books.open(small_blocks, source(ledger=make_miscoded_ledger())).ledger
    columns = list(make_miscoded_ledger()[0])
    expected = find_minimal_rules_brute_force(
        "t", df.toArrow().to_pylist(), columns, 2, Fraction(1, 100)
    )
    assert ("t", "customer_id", "region_id", 5, 807) in expected
    assert_same_rows(
        dependencies.discover_dependencies({"t": (df, columns)}).collect(), expected
    )


def test_exceptions_are_exact_for_frequent_and_rare_values_across_blocks(
    small_blocks, source
):
    source_dir = source(ledger=make_miscoded_ledger())
    expected = (
        connect_duckdb(source_dir)
        .sql(crosscheck.load_query("dependency_exceptions"))
        .fetchall()
    )
    assert len(expected) > 5
    assert_same_rows(
        reports.dependency_exceptions(small_blocks, source_dir).collect(), expected
    )


def test_exceptions_for_rules_with_common_column_share_one_shuffle(spark):
    dependents = [
        "account_id",
        "department_id",
        "region_id",
        "business_line",
        "project_id",
        "entry_type",
    ]
    dependent_exprs = [f"int(id = {n}) AS {name}" for n, name in enumerate(dependents)]
    ledger_df = spark.range(20_000, numPartitions=1).selectExpr(
        "id AS entry_id", "id % 10000 AS customer_id", *dependent_exprs
    )
    rule_rows = [
        (schema.LEDGER.name, "customer_id", name, 1, 20_000) for name in dependents
    ]
    books = Books.of(spark, {schema.LEDGER.name: ledger_df})
    rules_df = spark.createDataFrame(rule_rows, dependencies.DEPENDENCIES_SCHEMA)
    actual, shuffle_row_count = measure_shuffle_rows(
        spark,
        lambda: collect_sorted(
            dependencies.list_exceptions(books, rules_df), "row_key"
        ),
    )
    assert actual == list("012345") and shuffle_row_count < 4 * 20_000
