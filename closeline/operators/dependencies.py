"""Level-wise discovery of approximate functional dependencies (Huhtala et al., 1999).

A rule's violation count is the minimum number of rows to remove for it to hold: in each determinant group,
all rows except those with the most frequent dependent value. Spark counts violations for all tables and all
candidate rules of a level in one pass. Only the counts are collected, one row per rule, to plan the next level.

Four optimizations avoid most of the work without changing the result:

- a rule is pruned if it already holds for a subset of its determinant;
- columns known to be unique determine every other column;
- adding rows can only add violations, so a rule whose per-block violations exceed the tolerance is rejected
  without shuffling rows;
- rules whose determinants share a column are counted after a single shuffle on that column. Rows with a hot key
  in that column are counted with aggregations instead, so that no single task has to hold them.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import replace
from fractions import Fraction
from functools import partial
from itertools import combinations
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closeline.functions import majorities
from closeline.functions.frames import conform_to_schema, union_by_name
from closeline.functions.joins import lookup_join
from closeline.operators.audit import row_key_sql
from closeline.sources import schema
from closeline.sources.books import Books
from closeline.sources.schema import Table
from closeline.workspace import materialize

MAX_DETERMINANT_SIZE = 2
TOLERANCE = Fraction(1, 100)

# A value in more than FREQUENT_ROWS rows is a hot key. A determinant with at most FEW_GROUPS values needs no row shuffle.
FREQUENT_ROWS = 100_000
FEW_GROUPS = 2_000

FREE_TEXT_COLUMNS = ("memo",)

DEPENDENCIES_SCHEMA = "table_name string, determinant string, dependent string, violating_rows bigint, table_rows bigint"

EXCEPTIONS_SCHEMA = """table_name string, row_key string, determinant string, dependent string, found_value string,
    expected_value string, supporting_rows bigint"""


class FunctionalDependency(NamedTuple):
    """A rule that rows of `table` with equal `determinant` values have equal `dependent` values. Equality is null-safe."""

    table: str
    determinant: tuple[str, ...]
    dependent: str


class _ColumnProfile(NamedTuple):
    """Column statistics: counts of rows without a hot key, distinct values, all rows, and rows with the modal value."""

    rare_rows: int
    values: int
    rows: int
    commonest: int


class CellStore:
    """Selected columns of each table's distinct rows, materialized as strings in a common schema, with value counts."""

    def __init__(self, tables: Mapping[str, tuple[DataFrame, Sequence[str]]]):
        self.columns = {name: list(columns) for name, (_, columns) in tables.items()}
        self.names = [
            f"cell_{index}" for index in range(max(1, *map(len, self.columns.values())))
        ]
        self.rows = materialize(
            union_by_name(self._as_text(name, df) for name, (df, _) in tables.items())
        )
        self.spark = self.rows.sparkSession

        counts_df = materialize(self._value_counts())
        self.frequent = counts_df.where("key IS NOT NULL").select("key")
        agg_exprs = [
            "sum(IF(key IS NULL, n, 0))",
            "sum(different)",
            "sum(n)",
            "max(commonest)",
        ]
        profiles = (
            counts_df.groupBy("table_no", "place")
            .agg(*map(F.expr, agg_exprs))
            .collect()
        )
        specs = list(self.columns.items())
        self.profiles = {
            (specs[i][0], specs[i][1][j]): _ColumnProfile(*stats)
            for i, j, *stats in profiles
        }
        self.sizes = {
            table: profile.rows for (table, _), profile in self.profiles.items()
        }

    def table_no(self, table: str) -> int:
        return list(self.columns).index(table)

    def places(self, table: str, columns: Sequence[str]) -> list[int]:
        return [self.columns[table].index(column) for column in columns]

    def cells(self, table: str, columns: Sequence[str]) -> tuple[str, ...]:
        return tuple(self.names[index] for index in self.places(table, columns))

    def _as_text(self, table: str, rows: DataFrame) -> DataFrame:
        padded_columns = [
            *map(F.col, self.columns[table]),
            *[F.lit(None)] * len(self.names),
        ]
        string_columns = [
            column.cast("string").alias(name)
            for name, column in zip(self.names, padded_columns)
        ]
        return rows.distinct().select(
            F.lit(self.table_no(table)).alias("table_no"), *string_columns
        )

    def _value_counts(self) -> DataFrame:
        """Count values per column: one row for each hot key, with its hash as `key`, and one for all other values."""

        def select_column_values(place: int, name: str) -> DataFrame:
            table_ids = [
                table_id
                for table_id, columns in enumerate(self.columns.values())
                if place < len(columns)
            ]
            df = self.rows.where(F.col("table_no").isin(table_ids))
            return df.selectExpr("table_no", f"{place} AS place", f"{name} AS value")

        return (
            union_by_name(
                select_column_values(index, name)
                for index, name in enumerate(self.names)
            )
            .groupBy("table_no", "place", "value")
            .agg(F.count("*").alias("n"))
            .withColumn(
                "key",
                F.when(
                    F.col("n") > FREQUENT_ROWS, F.xxhash64("table_no", "place", "value")
                ),
            )
            .groupBy("table_no", "place", "key")
            .agg(
                F.sum("n").alias("n"),
                F.count("*").alias("different"),
                F.max("n").alias("commonest"),
            )
        )


def get_candidate_columns(table: Table) -> list[str]:
    """Return the identifier and categorical columns: all except amounts, timestamps and free text."""
    excluded_types = ("decimal", "timestamp")
    return [
        name
        for name, dtype in table.columns.items()
        if not dtype.startswith(excluded_types) and name not in FREE_TEXT_COLUMNS
    ]


def build_candidate_cells(books: Books) -> CellStore:
    """Materialize the twelve source tables' candidate columns for reuse by `discover_in_books` and `list_exceptions`."""
    return CellStore(
        {
            table.name: (books.table(table), get_candidate_columns(table))
            for table in schema.TABLES
        }
    )


def discover_in_books(
    books: Books,
    max_determinant: int = MAX_DETERMINANT_SIZE,
    tolerance: Fraction = TOLERANCE,
    cells: CellStore | None = None,
) -> DataFrame:
    """Run `discover_dependencies` on the source tables. Pass `cells` to reuse the result of `build_candidate_cells`."""
    return discover_dependencies(
        cells or build_candidate_cells(books), max_determinant, tolerance
    )


def discover_dependencies(
    tables: Mapping[str, tuple[DataFrame, Sequence[str]]] | CellStore,
    max_determinant: int = MAX_DETERMINANT_SIZE,
    tolerance: Fraction = TOLERANCE,
) -> DataFrame:
    """Find the minimal functional dependencies among each table's given columns, with exact violation counts.

    A rule holds if the fraction of the table's distinct rows that violate it is at most `tolerance`. It is
    minimal if it holds for no proper subset of its determinant. The determinant has up to `max_determinant`
    columns and is returned comma-separated; an empty one means the dependent is constant. An empty table
    has no rules. The search runs eagerly.
    """
    cells = tables if isinstance(tables, CellStore) else CellStore(tables)
    unique_columns = {
        column
        for column, profile in cells.profiles.items()
        if profile.values == profile.rows
    }

    valid_rules, row_counts = {}, cells.sizes
    for size in range(max_determinant + 1):
        rules = [
            rule
            for name in row_counts
            for rule in _generate_candidate_rules(
                name, cells.columns[name], size, valid_rules
            )
        ]
        valid_rules |= {
            rule: 0
            for rule in rules
            if (rule.table, *rule.determinant) in unique_columns
        }
        candidates = dict.fromkeys(rule for rule in rules if rule not in valid_rules)
        for count_fn in (
            (
                partial(_compute_violation_lower_bounds, tolerance=tolerance),
                _count_exact_violations,
            )
            if size
            else (_count_constant_violations,)
        ):
            violation_counts = _tallies(count_fn, cells, list(candidates))
            candidates = {
                rule: n
                for rule, n in violation_counts.items()
                if n <= tolerance * row_counts[rule.table]
            }
        valid_rules |= candidates

    records = [
        (table, ",".join(determinant), dependent, count, row_counts[table])
        for (table, determinant, dependent), count in valid_rules.items()
    ]
    return _create_dataframe(cells.spark, sorted(records), DEPENDENCIES_SCHEMA)


def find_violations(
    rows: DataFrame, determinant: Sequence[str], dependent: str
) -> DataFrame:
    """Return the distinct rows that `discover_dependencies` counts as violations, with their group's `expected` value.

    The expected value is the most frequent dependent value. Ties resolve to the lowest value.
    """
    distinct_df = rows.distinct()
    return _find_minority_rows(
        distinct_df, distinct_df.withColumn("_weight", F.lit(1)), determinant, dependent
    ).drop("supporting_rows")


def list_exceptions(
    books: Books, rules: DataFrame, cells: CellStore | None = None
) -> DataFrame:
    """List the source rows that violate the `rules` from `discover_in_books`. Each rule yields `violating_rows` rows.

    Each row has its key, its actual value, and the expected value held by `supporting_rows` other rows with the
    same determinant. Ties resolve to the lowest string, nulls first. High support suggests a miscoded row; a
    one-to-one tie may be chance. Pass `cells` from `build_candidate_cells` to avoid materializing them again.
    """
    violated_rules = [
        FunctionalDependency(
            row.table_name,
            tuple(filter(None, row.determinant.split(","))),
            row.dependent,
        )
        for row in rules.where("violating_rows > 0").collect()
        if any(row.table_name == table.name for table in schema.TABLES)
    ]
    tables = [
        table
        for table in schema.TABLES
        if any(rule.table == table.name for rule in violated_rules)
    ]

    def get_required_columns(table: Table) -> list[str]:
        table_rules = [rule for rule in violated_rules if rule.table == table.name]
        return sorted(
            {
                *table.key,
                *(
                    column
                    for rule in table_rules
                    for column in (*rule.determinant, rule.dependent)
                ),
            }
        )

    if tables:
        cells = cells or CellStore(
            {
                table.name: (books.table(table), get_required_columns(table))
                for table in tables
            }
        )
        violated_rules = [rule for rule in violated_rules if rule.table in cells.sizes]
    if not violated_rules:
        return _create_dataframe(books.spark, [], EXCEPTIONS_SCHEMA)

    when_clauses = " ".join(
        f"WHEN {cells.table_no(table.name)} THEN {row_key_sql(replace(table, key=cells.cells(table.name, table.key)))}"
        for table in tables
    )
    batches = _RuleBatches(cells, violated_rules)
    row_key_expr = f"CASE table_no {when_clauses} END AS row_key"
    skewed_violations_df = _find_minority_rows(
        batches.readings(batches.crowded(row_key_expr), "row_key"),
        batches.votes(),
        batches.group,
        "found_value",
    )
    violations_df = union_by_name(
        [
            majorities.find_minority_rows(
                batches.gathered(row_key_expr), batches.ballots
            ),
            skewed_violations_df,
        ]
    )
    rule_lookup_df = _create_dataframe(
        books.spark,
        [
            (rule_id, table, ",".join(determinant), dependent)
            for rule_id, (table, determinant, dependent) in enumerate(violated_rules)
        ],
        "rule int, table_name string, determinant string, dependent string",
    )
    exceptions_df = violations_df.join(
        F.broadcast(rule_lookup_df), "rule"
    ).withColumnRenamed("expected", "expected_value")
    return materialize(conform_to_schema(exceptions_df, EXCEPTIONS_SCHEMA))


class _RuleBatches:
    """Rules batched by table and partition column, the determinant column that distributes the rows best.

    Each batch (`lot`) gets its table's rows once, with only the columns it uses. Rows with the same determinant
    have the same partition key, so a group is returned entirely by either `gathered` or `crowded`.
    """

    def __init__(self, cells: CellStore, rules: Sequence[FunctionalDependency]):
        self.cells = cells
        batches = defaultdict(dict)
        for rule_id, rule in enumerate(rules):
            batches[rule.table, self._lead(rule)][rule_id] = rule
        self.ballots = [
            {rule_id: _get_rule_columns(cells, rule) for rule_id, rule in batch.items()}
            for batch in batches.values()
        ]
        self.group = [
            "rule",
            *(
                f"given_{i}"
                for i in range(max(len(rule.determinant) for rule in rules))
            ),
        ]
        self._rare_rows = sum(
            cells.profiles[table, column].rare_rows
            for table, column in batches
            if column is not None
        )

        self._lots, self._picks = [], []
        for batch_id, ((table, partition_column), batch) in enumerate(batches.items()):
            indices_by_rule = {
                rule_id: cells.places(table, [rule.dependent, *rule.determinant])
                for rule_id, rule in batch.items()
            }
            column_mask = [
                any(i in indices for indices in indices_by_rule.values())
                for i in range(len(cells.names))
            ]
            partition_column_index = (
                None
                if partition_column is None
                else cells.columns[table].index(partition_column)
            )
            self._lots.append(
                (cells.table_no(table), batch_id, partition_column_index, column_mask)
            )
            self._picks += [
                (batch_id, rule_id, indices)
                for rule_id, indices in indices_by_rule.items()
            ]

    def gathered(self, *extra_exprs: str) -> DataFrame:
        """Return the rows whose partition key is not hot, co-located by that key."""
        non_hot_df = lookup_join(
            self._dealt(True, extra_exprs), self.cells.frequent, "key", "left_anti"
        )
        return majorities.gathered(non_hot_df, self._rare_rows)

    def crowded(self, *extra_exprs: str) -> DataFrame:
        """Return the rows with a hot partition key, plus all rows of batches without a partition column."""
        hot_df = lookup_join(
            self._dealt(True, extra_exprs), self.cells.frequent, "key", "left_semi"
        )
        return union_by_name([hot_df, self._dealt(False, extra_exprs)])

    def votes(self) -> DataFrame:
        """Return the `readings` of the `crowded` rows, pre-aggregating identical rows with their count as `_weight`."""
        weighted_df = (
            self.crowded()
            .groupBy("lot", *self.cells.names)
            .agg(F.count("*").alias("_weight"))
        )
        return self.readings(weighted_df, "_weight")

    def readings(self, rows: DataFrame, extra_expr: str) -> DataFrame:
        """Expand each row to one per rule in its batch, with the `group` columns and the dependent as `found_value`."""
        indices_df = _create_dataframe(
            self.cells.spark, self._picks, "lot int, rule int, picks array<int>"
        )
        aliases = ["found_value", *self.group[1:]]
        value_exprs = [
            f"{self._cell_at(f'get(picks, {i})')} AS {alias}"
            for i, alias in enumerate(aliases)
        ]
        return rows.join(F.broadcast(indices_df), "lot").selectExpr(
            "rule", *value_exprs, extra_expr
        )

    def _lead(self, rule: FunctionalDependency) -> str | None:
        profiles = {
            column: self.cells.profiles[rule.table, column]
            for column in rule.determinant
        }
        is_high_cardinality = (
            math.prod(profile.values for profile in profiles.values()) > FEW_GROUPS
        )
        return (
            max(profiles, key=profiles.get, default=None)
            if is_high_cardinality
            else None
        )

    def _dealt(
        self, has_partition_column: bool, extra_exprs: Sequence[str]
    ) -> DataFrame:
        batches = [
            batch
            for batch in self._lots
            if (batch[2] is not None) == has_partition_column
        ]
        batches_df = _create_dataframe(
            self.cells.spark,
            batches,
            "table_no int, lot int, place int, used array<boolean>",
        )
        df = self.cells.rows.where(
            F.col("table_no").isin(sorted({table_id for table_id, *_ in batches}))
        )
        masked_exprs = [
            f"IF(used[{i}], {name}, NULL) AS {name}"
            for i, name in enumerate(self.cells.names)
        ]
        key_expr = f"xxhash64(table_no, place, {self._cell_at('place')}) AS key"
        return df.join(F.broadcast(batches_df), "table_no").selectExpr(
            "lot", key_expr, *masked_exprs, *extra_exprs
        )

    def _cell_at(self, place: str) -> str:
        return f"CASE {place} {' '.join(f'WHEN {i} THEN {name}' for i, name in enumerate(self.cells.names))} END"


def _find_minority_rows(
    rows: DataFrame, weighted_df: DataFrame, determinant: Sequence[str], dependent: str
) -> DataFrame:
    """Return the rows that differ from their group's `expected` value. Only groups with conflicts are joined back.

    Each row of `weighted_df` represents `_weight` input rows.
    """
    group_key = F.struct(F.lit(0), *determinant).alias("_group")
    modes_df = (
        weighted_df.groupBy(group_key, F.col(dependent).alias("expected"))
        .agg(F.sum("_weight").alias("votes"))
        .groupBy("_group")
        .agg(
            F.expr("min(struct(-votes, expected)).expected AS expected"),
            F.max("votes").alias("supporting_rows"),
            F.count("*").alias("_values"),
        )
    )
    conflicts_df = materialize(modes_df.where("_values > 1").drop("_values"))
    return (
        lookup_join(rows.select("*", group_key), conflicts_df, "_group")
        .where(f"NOT {dependent} <=> expected")
        .drop("_group")
    )


def _generate_candidate_rules(
    table: str,
    columns: Sequence[str],
    size: int,
    valid_rules: Mapping[FunctionalDependency, int],
) -> Iterator[FunctionalDependency]:
    for determinant in combinations(columns, size):
        subsets = [
            subset
            for length in range(size)
            for subset in combinations(determinant, length)
        ]
        for dependent in columns:
            if dependent not in determinant and not any(
                FunctionalDependency(table, subset, dependent) in valid_rules
                for subset in subsets
            ):
                yield FunctionalDependency(table, determinant, dependent)


def _tallies(
    count: Callable[[CellStore, list[FunctionalDependency]], DataFrame],
    cells: CellStore,
    rules: list[FunctionalDependency],
) -> dict[FunctionalDependency, int]:
    """Run `count` and collect the total number of violations (`outvoted`) per rule."""
    totals = (
        count(cells, rules).groupBy("rule").sum("outvoted").collect() if rules else []
    )
    return {rules[rule_id]: violation_count for rule_id, violation_count in totals}


def _count_constant_violations(
    cells: CellStore, rules: Sequence[FunctionalDependency]
) -> DataFrame:
    profiles = [cells.profiles[rule.table, rule.dependent] for rule in rules]
    violation_counts = [profile.rows - profile.commonest for profile in profiles]
    return _create_dataframe(
        cells.spark, list(enumerate(violation_counts)), "rule int, outvoted bigint"
    )


def _compute_violation_lower_bounds(
    cells: CellStore, rules: Sequence[FunctionalDependency], tolerance: Fraction
) -> DataFrame:
    """Count violations within unshuffled blocks of rows. The tolerance is doubled to allow for tasks that find fewer."""
    rule_columns = [
        {
            rule_id: _get_rule_columns(cells, rule)
            for rule_id, rule in enumerate(rules)
            if rule.table == table
        }
        for table in cells.columns
    ]
    return majorities.count_minority_rows(
        cells.rows.withColumnRenamed("table_no", "lot"),
        rule_columns,
        float(2 * tolerance),
    )


def _count_exact_violations(
    cells: CellStore, rules: Sequence[FunctionalDependency]
) -> DataFrame:
    batches = _RuleBatches(cells, rules)
    skewed_counts_df = (
        batches.votes()
        .groupBy(*batches.group, "found_value")
        .agg(F.sum("_weight").alias("n"))
        .groupBy(*batches.group)
        .agg(F.expr("sum(n) - max(n) AS outvoted"))
    )
    return union_by_name(
        [
            majorities.count_minority_rows(batches.gathered(), batches.ballots),
            skewed_counts_df.select("rule", "outvoted"),
        ]
    )


def _get_rule_columns(
    cells: CellStore, rule: FunctionalDependency
) -> tuple[tuple[str, ...], str]:
    return cells.cells(rule.table, rule.determinant), *cells.cells(
        rule.table, [rule.dependent]
    )


def _create_dataframe(
    spark: SparkSession, rows: Sequence[tuple], columns: str
) -> DataFrame:
    spark_schema = StructType.fromDDL(columns)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
