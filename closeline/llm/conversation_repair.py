"""Minimum-cost repair of conversations into an optional system turn followed by user/assistant turn pairs.

Spark sorts the messages and flags their faults. A streaming Viterbi search (see `viterbi`) then
selects the edits, buffering only the messages whose edit is undecided. A conversation large enough to
fill a task is range-partitioned into bands. Each band is searched from every state, a second search over
the per-band results selects the boundary states, and the bands are then edited in parallel.
"""

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closeline.functions.frames import union_by_name
from closeline.functions.joins import find_hot_keys, with_group_aggregates
from closeline.functions.ordering import partition_by_range
from closeline.llm.batches import map_sorted_groups
from closeline.llm.viterbi import Transition, Trellis

START, PROMPTED, ASKED, ANSWERED, END = range(5)

# Next state by current state and role initial. Any transition not listed is invalid.
TRANSITIONS = {
    START: {"s": PROMPTED, "u": ASKED},
    PROMPTED: {"u": ASKED},
    ASKED: {"a": ANSWERED},
    ANSWERED: {"u": ASKED},
}
VALID_ROLE_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}

FAULTS = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

EDIT_COLUMNS = "step long, edit string, cost long, fault string, turn long, given_role string, role string, text string"
REPORT_COLUMNS = (
    f"{' long, '.join(COUNT_COLUMNS)} long, audit string, repaired_sha256 string"
)

_SORT_COLUMNS = ("conv_id", "turn", "role", "text")


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit type, plus the penalty for retaining a truncated message. Keeping a message is otherwise free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError("no cost may be negative, and inserting may not be free")


def repair_conversations(
    messages: DataFrame, costs: EditCosts = EditCosts()
) -> DataFrame:
    """Return the minimum-cost edits for `messages` (`conv_id`, `turn`, `role`, `text`), one per row, numbered by `step`.

    `edit` is 'keep', 'rerole', 'delete' or 'insert'. The non-deleted rows, with their new `role`, form the
    repaired conversation. Inserted rows have empty text and a null `turn` and `given_role`.
    `fault` is the first that applies of 'blank' (whitespace only), 'duplicate' (same role and text as an
    earlier message) and 'truncated' (does not end in `.`, `!` or `?`). The first two force a deletion.
    Roles are compared by their initial. Cost ties are broken by the alphabetical order of the edits.

    Messages are sorted by `turn` (nulls first), role and text, so a repeated row is a duplicate.
    Null roles and texts are treated as empty, and null `conv_id`s form one conversation. Texts are never
    shortened. Other columns are ignored, and empty input returns no rows.
    """
    return union_by_name(_compute_edits(messages, EditPlanner(costs)))


def build_repair_reports(
    messages: DataFrame,
    expected: DataFrame | None = None,
    costs: EditCosts = EditCosts(),
) -> DataFrame:
    """Summarize the faults and repair of each conversation, following the rules of `repair_conversations`.

    `gaps` counts missing turn numbers between the first and last turn; `blank`, `duplicate` and
    `truncated` count faults; and `illegal` counts adjacent messages with an invalid role transition.
    `cost` and `audit` (the initial of each edit) describe the repair. `repaired_sha256` hashes the result
    as `role:text` lines. A `conv_id` in `expected` with no messages is reported as an empty conversation.

    Hashing is sequential, so all edits of a conversation stream through a single task.
    """
    regular_edits, *hot_edits = _compute_edits(messages, EditPlanner(costs))
    sorted_edits = [
        regular_edits,
        *(
            edits.repartition("conv_id").sortWithinPartitions("conv_id", "step")
            for edits in hot_edits
        ),
    ]
    reports = [
        map_sorted_groups(edits, ["conv_id"], _build_report, REPORT_COLUMNS)
        for edits in sorted_edits
    ]
    if expected is not None:
        (empty_report,) = _build_report(iter(()))
        missing_ids = (
            expected.select("conv_id")
            .distinct()
            .subtract(messages.select("conv_id").distinct())
        )
        reports.append(
            missing_ids.withColumns(
                {name: F.lit(value) for name, value in empty_report.items()}
            )
        )
    return union_by_name(reports)


class Edit(NamedTuple):
    """An edit operation, its cost, and the role assigned by a 'rerole' or 'insert'."""

    name: str
    cost: int
    role: str | None = None


class EditPlanner:
    """Models edits as state machine transitions and searches over them. Each transition is labeled with its edits."""

    def __init__(self, costs: EditCosts):
        self.costs = costs
        # Any state can follow another state's path with at most two insertions and one system turn deletion.
        self.margin = 2 * costs.insert + costs.delete
        self.closing = {
            state: [_make_move(self._completion(state), END)] for state in TRANSITIONS
        }
        self._known_moves = {}

    def edit(self, messages: Iterator[dict]) -> Iterator[dict]:
        """Yield the edit rows for a conversation, or for a band whose messages carry its assigned `route`."""
        for step, (message, edit) in enumerate(self._decide(messages)):
            route = message.get("route") or {"first_step": 0}
            edit_fields = {
                "step": route["first_step"] + step,
                "edit": edit.name,
                "cost": edit.cost,
            }
            if edit.name == "insert":
                yield {**edit_fields, "role": edit.role, "text": ""}
            else:
                message_fields = {
                    name: message[name] for name in ("fault", "turn", "text")
                }
                role = message["role"] if edit.name == "keep" else edit.role
                yield {
                    **edit_fields,
                    **message_fields,
                    "given_role": message["role"],
                    "role": role,
                }

    def crossings(self, messages: Iterator[dict]) -> Iterator[dict]:
        """Yield the best paths through a band for each `entry` and `exit` state. `place` ranks them by edit sequence."""
        trellises = {state: Trellis(state, self.margin) for state in TRANSITIONS}
        n_decided = Counter()
        for message in messages:
            for state, trellis in trellises.items():
                n_decided[state] += sum(
                    len(edits) for _, edits in trellis.advance(self._moves(message))
                )
        for state, trellis in trellises.items():
            for rank, path in enumerate(trellis.survivors):
                n_edits = n_decided[state] + sum(map(len, trellis.suffix(path)))
                yield {
                    "entry": state,
                    "exit": path.state,
                    "place": rank,
                    "cost": path.cost,
                    "n_edits": n_edits,
                }

    def routes(self, band_paths: Iterator[dict]) -> Iterator[dict]:
        """Yield each band's entry state, exit state and first step on the conversation's best path."""
        trellis = Trellis(START, self.margin)
        best_path = []
        for band, paths in groupby(band_paths, itemgetter("_band")):
            transitions = defaultdict(list)
            for path in paths:
                label = itemgetter("place", "entry", "exit", "n_edits")(path)
                transitions[path["entry"]].append(
                    Transition(label, path["exit"], path["cost"])
                )
            best_path += trellis.advance(transitions, band)
        best_path += trellis.advance(self.closing)[:-1]

        first_step = 0
        for band, (_, entry_state, exit_state, n_edits) in best_path:
            route = {
                "entry": entry_state,
                "exit": END if band == best_path[-1][0] else exit_state,
                "first_step": first_step,
            }
            yield {"_band": band, "route": route}
            first_step += n_edits

    def _decide(self, messages: Iterator[dict]) -> Iterator[tuple[dict, Edit]]:
        """Yield (message, edit) as soon as each edit is final. Insertions are paired with an adjacent message."""
        first = message = next(messages)
        route = first.get("route") or {"entry": START, "exit": END}
        trellis = Trellis(route["entry"], self.margin)

        def advance(transitions: dict, message: dict) -> Iterator[tuple[dict, Edit]]:
            return (
                (finalized, edit)
                for finalized, edits in trellis.advance(transitions, message)
                for edit in edits
            )

        yield from advance(self._moves(first), first)
        for message in messages:
            yield from advance(self._moves(message), message)
        yield from advance(
            (
                self.closing
                if route["exit"] == END
                else {route["exit"]: [_make_move((), END)]}
            ),
            message,
        )

    def _moves(self, message: dict) -> dict[int, list[Transition]]:
        cache_key = message["role"][:1], message["fault"]
        if cache_key not in self._known_moves:
            self._known_moves[cache_key] = {
                state: list(self._moves_from(state, *cache_key))
                for state in TRANSITIONS
            }
        return self._known_moves[cache_key]

    def _moves_from(
        self, state: int, role_initial: str, fault: str | None
    ) -> Iterator[Transition]:
        """Yield the candidate transitions from `state` for one message.

        Insert-then-delete is omitted because it loses the tie to delete-then-insert. Two insertions never help.
        """
        yield _make_move((Edit("delete", self.costs.delete),), state)
        if fault in ("blank", "duplicate"):
            return
        penalty = self.costs.truncated if fault else 0
        inserted_role, state_after_insert = _next_transition(state)
        for prefix, source in (
            ((), state),
            ((Edit("insert", self.costs.insert, inserted_role),), state_after_insert),
        ):
            if role_initial in TRANSITIONS[source]:
                yield _make_move(
                    (*prefix, Edit("keep", penalty)), TRANSITIONS[source][role_initial]
                )
            role, target = _next_transition(source)
            yield _make_move(
                (*prefix, Edit("rerole", self.costs.rerole + penalty, role)), target
            )

    def _completion(self, state: int) -> tuple[Edit, ...]:
        if state in (START, ANSWERED):
            return ()
        role, target = _next_transition(state)
        return Edit("insert", self.costs.insert, role), *self._completion(target)


def _next_transition(state: int) -> tuple[str, int]:
    """Return the next expected role and the state it leads to."""
    return ("assistant", ANSWERED) if state == ASKED else ("user", ASKED)


def _make_move(edits: tuple[Edit, ...], target: int) -> Transition:
    return Transition(edits, target, sum(edit.cost for edit in edits))


def _compute_edits(messages: DataFrame, planner: EditPlanner) -> list[DataFrame]:
    """Return the edits for regular conversations (each sorted within one partition), then those for any hot keys."""
    messages = messages.selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    hot_keys = find_hot_keys(messages, ["conv_id"])
    if not hot_keys:
        return [_edit_by_conversation(messages, planner)]
    is_hot = F.xxhash64("conv_id").isin(*hot_keys.shares)
    return [
        _edit_by_conversation(messages.filter(~is_hot), planner),
        _edit_by_range(messages.filter(is_hot), planner),
    ]


def _edit_by_conversation(messages: DataFrame, planner: EditPlanner) -> DataFrame:
    occurrence = F.row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    )
    flagged = messages.repartition("conv_id").withColumn(
        "fault", _classify_fault(occurrence > 1)
    )
    return map_sorted_groups(
        flagged.sortWithinPartitions(*_SORT_COLUMNS, _is_duplicate()),
        ["conv_id"],
        planner.edit,
        EDIT_COLUMNS,
    )


def _edit_by_range(messages: DataFrame, planner: EditPlanner) -> DataFrame:
    # Identical messages are interchangeable, so the source partition ID is a safe tiebreaker.
    partitioned = partition_by_range(
        messages.withColumn("copy", F.spark_partition_id()), [*_SORT_COLUMNS, "copy"]
    )
    with_dedup_key = partitioned.withColumn(
        "said", F.struct("conv_id", "role", F.sha2("text", 256))
    )
    flagged = (
        with_group_aggregates(
            with_dedup_key, ["said"], {"first_said": F.min("_position")}
        )
        .withColumn("fault", _classify_fault(F.col("_position") > F.col("first_said")))
        .withColumn("run", F.struct("conv_id", "_band"))
    )

    def repartition_by_band(df: DataFrame, *columns: str) -> DataFrame:
        repartitioned = df.select(
            "conv_id", "_band", "_position", "role", "fault", *columns
        ).repartition("_band")
        return repartitioned.sortWithinPartitions("_position")

    group_keys = ["conv_id", "_band"]
    band_paths = map_sorted_groups(
        repartition_by_band(flagged),
        group_keys,
        planner.crossings,
        "entry int, exit int, place int, cost long, n_edits long",
    )
    routes = map_sorted_groups(
        band_paths.repartition("conv_id").sortWithinPartitions(*group_keys),
        ["conv_id"],
        planner.routes,
        "_band int, route struct<entry:int,exit:int,first_step:long>",
    )
    # Safe to broadcast: the row count is at most the number of bands plus the number of hot conversations.
    routed = flagged.join(
        F.broadcast(routes.select(F.struct(*group_keys).alias("run"), "route")), "run"
    )
    return map_sorted_groups(
        repartition_by_band(routed, "turn", "text", "route"),
        group_keys,
        planner.edit,
        EDIT_COLUMNS,
    ).drop("_band")


def _classify_fault(is_duplicate: Column) -> Column:
    text = F.col("text")
    return (
        F.when(~text.rlike(r"[^ \t-\r]"), "blank")
        .when(is_duplicate, "duplicate")
        .when(~text.rlike(r"[.!?][ \t-\r]*+\z"), "truncated")
    )


def _is_duplicate() -> Column:
    return F.col("fault").eqNullSafe("duplicate")


def _build_report(edits: Iterator[dict]) -> Iterator[dict]:
    counts = Counter()
    audit = bytearray()
    hasher = hashlib.sha256()
    last_turn = None
    last_initial = None
    separator = ""
    for row in edits:
        audit += row["edit"][0].upper().encode()
        counts["cost"] += row["cost"]
        if row["edit"] != "delete":
            hasher.update(f"{separator}{row['role']}:{row['text']}".encode())
            separator = "\n"
        if row["edit"] != "insert":
            role_initial = row["given_role"][:1]
            counts[row["fault"]] += 1
            counts["illegal"] += (
                last_initial is not None
                and (last_initial, role_initial) not in VALID_ROLE_PAIRS
            )
            counts["gaps"] += (
                0 if last_turn is None else max(row["turn"] - last_turn - 1, 0)
            )
            last_turn = row["turn"]
            last_initial = role_initial
    yield {
        **{name: counts[name] for name in COUNT_COLUMNS},
        "audit": audit.decode(),
        "repaired_sha256": hasher.hexdigest(),
    }
