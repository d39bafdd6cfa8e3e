import random

from closeline.functions.as_of import as_of_join
from closeline.operators import known_billing
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted


def test_as_of_join_matches_nested_loop_and_partitions_hot_keys_by_time(
    either_spark, spark, tmp_path
):
    rng = random.Random(1)

    def generate_key_and_time() -> tuple:
        key = rng.choice(
            ["busy"] * 4
            + ["quiet", None, *(f"k{rng.randrange(300)}" for _ in range(3))]
        )
        return key, rng.choice(
            [None, 500, 500, *(rng.randrange(1000) for _ in range(7))]
        )

    rows = [(row_id, *generate_key_and_time()) for row_id in range(4000)]
    versions = [
        (key, time, rng.choice([None, 1, 2, 3]))
        for key, time in (generate_key_and_time() for _ in range(1500))
    ]
    # This key has a single version, which must be forward-filled across time bands with no version.
    versions = [version for version in versions if version[0] != "quiet"] + [
        ("quiet", 100, 7)
    ]

    def create_parquet_df(data: list, schema: str, name: str):
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}")
        return either_spark.read.parquet(f"{tmp_path}/{name}")

    def get_version_as_of(key: str | None, time: int | None) -> tuple:
        key_versions = [
            (valid_from, value)
            for version_key, valid_from, value in versions
            if key and version_key == key and valid_from is not None
        ]
        candidates = [
            version
            for version in key_versions
            if time is not None and version[0] <= time
        ]
        return max(
            candidates,
            key=lambda version: (version[0], version[1] or 0),
            default=(None, None),
        )

    left_df = create_parquet_df(rows, "id int, k string, at int", "rows")
    right_df = create_parquet_df(versions, "k string, since int, v int", "v")
    joined_df = as_of_join(left_df, right_df, ["k"], "at", "since")
    assert ("_band" in get_physical_plan(joined_df)) == (either_spark is not spark)
    assert_same_rows(
        joined_df.collect(), [(*row, *get_version_as_of(*row[1:])) for row in rows]
    )


def test_entry_joins_latest_month_available_at_posting_not_latest_load(books):
    loads = [
        ("04", "05-01", 10),
        ("05", "06-01", 20),
        ("04", "06-10", 11),
        ("06", "07-01", 30),
        ("06", "07-09", 31),
    ]
    entries = [
        ("04", "04-30"),
        ("06", "06-15"),
        ("04", "06-15"),
        ("06", "07-01"),
        ("06", "07-09"),
        ("03", "08-01"),
    ]
    joined_df = known_billing.join_subscriptions_as_of_posting(
        books(
            subscriptions=[
                {
                    "month_start": f"2026-{month}-01",
                    "loaded_at": f"2026-{day}",
                    "ending_mrr_usd": ending_mrr,
                }
                for month, day, ending_mrr in loads
            ],
            ledger=[
                {"month_start": f"2026-{month}-01", "posted_at": f"2026-{day}"}
                for month, day in entries
            ],
        )
    )
    assert collect_sorted(joined_df, "entry_id", "known_mrr_usd", "status") == [
        (1, None, "none"),
        (2, 20, "earlier_month"),
        (3, 11, "final"),
        (4, 30, "restated"),
        (5, 31, "final"),
        (6, None, "none"),
    ]
