"""Tests for conversation repair. All conversations are synthetic."""

import random
from collections import defaultdict
from itertools import count, cycle, islice, product

import pytest

from closeline.functions.joins import find_hot_keys
from closeline.llm.conversation_repair import (
    EditCosts,
    EditPlanner,
    repair_conversations,
    build_repair_reports,
)
from closeline.llm.viterbi import Transition, Trellis
from tests.llm import plain_repair
from tests.llm.corpus import to_sorted_tuples, with_clashing_columns

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["user", "assistant"] * 4 + ["system", "tool", "", None]


def table(spark, rows):
    return spark.createDataFrame(rows, MESSAGES_SCHEMA)


def generate_conversation_rows(
    seed: int, conv_id: int | None, length: int
) -> list[tuple]:
    rng = random.Random(seed)

    def generate_row(index: int) -> tuple:
        turn = rng.choice([index] * 8 + [index + 2, None])
        texts = [f"Say {index}."] * 5 + [
            f"cut {index}",
            "Again!",
            "So? \n",
            "é.\xa0",
            " \t",
            "",
            None,
        ]
        return conv_id, turn, rng.choice(ROLES), rng.choice(texts)

    rows = [generate_row(index) for index in range(length)]
    return rows + rng.sample(rows, length // 8)


def build_expected_reports(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    return to_sorted_tuples(
        (conv_id, *plain_repair.build_report(messages))
        for conv_id, messages in conversations.items()
    )


def summarize_edits(
    messages: list[tuple[str, str]], costs: EditCosts = EditCosts()
) -> tuple[int, str]:
    rows = zip(messages, plain_repair.find_violations(messages))
    records = (
        {"turn": 0, "role": role, "text": text, "fault": violation}
        for (role, text), violation in rows
    )
    edits = list(EditPlanner(costs).edit(records))
    return sum(edit["cost"] for edit in edits), "".join(
        edit["edit"][0].upper() for edit in edits
    )


@pytest.mark.parametrize("length", [1, 2, 3])
def test_short_conversations_get_minimum_cost_repair(length):
    message_templates = list(
        product(["system", "user", "assistant", "tool"], ["Fine {}.", "cut {}", ""])
    )
    for conversation in product(message_templates, repeat=length):
        messages = [
            (role, text.format(index))
            for index, (role, text) in enumerate(conversation)
        ]
        assert (
            summarize_edits(messages)
            == plain_repair.repair_brute_force(messages)
            == plain_repair.repair_with_dp(messages)[:2]
        )


def test_first_edit_breaks_tie_in_long_conversation():
    user_messages = [("user", f"Line {index}.") for index in range(20_001)]
    assert summarize_edits(user_messages) == (10_002, "D" + "KR" * 10_000)
    assert summarize_edits(user_messages[:-1]) == (10_000, "KR" * 10_000)


def test_inserts_missing_turns_when_insert_cost_is_low():
    messages = [("system", "Be brief."), ("assistant", "Hello."), ("user", "Why?")]
    assert summarize_edits(messages, EditCosts(rerole=9, delete=9, insert=1)) == (
        2,
        "KIKKI",
    )
    with pytest.raises(ValueError):
        EditCosts(insert=0)


def test_unbounded_conversation_emits_edits_with_bounded_lag():
    turn_counter = count()
    roles = cycle(["user", "assistant", "user", "assistant", "assistant"])
    message_stream = (
        {"turn": turn, "role": role, "text": "", "fault": None}
        for turn, role in zip(turn_counter, roles)
    )
    assert (
        len(list(islice(EditPlanner(EditCosts()).edit(message_stream), 5000))) == 5000
    )
    assert next(turn_counter) < 5020


def test_trellis_prunes_common_prefix_of_survivor_paths():
    trellis, decided = Trellis(0, margin=10), []
    transitions = {
        0: [Transition("a", 0, 0), Transition("b", 1, 1)],
        1: [Transition("c", 1, 0)],
    }
    for step in range(3):
        decided += trellis.advance(
            {0: transitions[0][:1], 1: transitions[1]} if step else transitions, step
        )
    assert decided == [] and [trellis.suffix(path) for path in trellis.survivors] == [
        list("aaa"),
        list("bcc"),
    ]
    assert trellis.advance({1: [Transition("d", 0, 0), Transition("e", 1, 0)]}, 3) == [
        (0, "b"),
        (1, "c"),
        (2, "c"),
    ]
    assert (
        len(trellis.undecided) == 1 and trellis.survivors[0].node.parent.parent is None
    )


def test_edit_rows_describe_repaired_conversation(spark):
    messages = [
        (0, "user", "Hi."),
        (0, "user", "Hi."),
        (1, "user", "Hello!"),
        (4, "user", " "),
        (5, "user", "And th"),
    ]
    edits = (
        repair_conversations(table(spark, [(7, *row) for row in messages]))
        .orderBy("step")
        .collect()
    )
    assert [tuple(row) for row in edits] == [
        (7, 0, "keep", 0, None, 0, "user", "user", "Hi."),
        (7, 1, "delete", 2, "duplicate", 0, "user", None, "Hi."),
        (7, 2, "rerole", 1, None, 1, "user", "assistant", "Hello!"),
        (7, 3, "delete", 2, "blank", 4, "user", None, " "),
        (7, 4, "delete", 2, "truncated", 5, "user", None, "And th"),
    ]


def test_reports_match_reference_implementation_on_edge_cases(spark):
    rows = [
        row
        for n, conv_id in enumerate([None, *range(300)])
        for row in generate_conversation_rows(n, conv_id, n % 14 + 1)
    ]
    rows += [
        (-5, 0, "user", "long " * 400_000 + "?"),
        (-5, 1, "assistant", "." + " " * 1_000_000),
    ]
    reports_df = build_repair_reports(
        with_clashing_columns(table(spark, rows)).selectExpr(
            "*", "1 AS fault", "2 AS route"
        )
    )
    assert to_sorted_tuples(reports_df.collect()) == build_expected_reports(rows)


def test_skewed_conversations_get_same_edits_when_split_into_ranges(
    spark, shuffling_spark, tmp_path
):
    rows = generate_conversation_rows(1, None, 1500) + [
        (1, turn, "user", f"Line {turn}.") for turn in range(1501)
    ]
    rows += [(2, 3, "user", "The same.")] * 1500 + [(2, 4, "assistant", "Yes.")]
    rows += [
        row
        for conv_id in range(3, 40)
        for row in generate_conversation_rows(conv_id, conv_id, 6)
    ]
    table(spark, rows).write.parquet(f"{tmp_path}/messages")
    default_df, shuffled_df = (
        session.read.parquet(f"{tmp_path}/messages")
        for session in (spark, shuffling_spark)
    )
    assert (
        not find_hot_keys(default_df, ["conv_id"])
        and len(find_hot_keys(shuffled_df, ["conv_id"]).shares) == 3
    )

    assert to_sorted_tuples(
        build_repair_reports(shuffled_df).collect()
    ) == build_expected_reports(rows)
    for costs in (EditCosts(), EditCosts(rerole=4, delete=3, insert=1)):
        unsplit_edits, split_edits = (
            repair_conversations(df, costs).collect()
            for df in (default_df, shuffled_df)
        )
        assert to_sorted_tuples(split_edits) == to_sorted_tuples(unsplit_edits)


def test_expected_conversations_without_rows_are_reported_as_empty(spark):
    expected_df = table(
        spark, [(1, 0, "user", "a"), (None, 0, "user", "b"), (None, 1, "user", "c")]
    )
    empty_df = table(spark, [])
    assert (
        repair_conversations(empty_df).collect()
        == build_repair_reports(empty_df).collect()
        == []
    )
    empty_report = plain_repair.build_report([])
    assert to_sorted_tuples(build_repair_reports(empty_df, expected_df).collect()) == [
        (1, *empty_report),
        (None, *empty_report),
    ]
    assert build_repair_reports(expected_df, expected_df).count() == 2
