r"""Format conversations for training, with a loss mask and attachment metadata.

Each turn is rendered as `<|im_start|>role\ncontent<|im_end|>\n`. Control tokens in roles and text are escaped,
so a message cannot inject another turn or an attachment, and turns can be parsed back losslessly.
"""

import hashlib
import re
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closeline.functions.joins import find_hot_keys
from closeline.functions.ordering import with_neighbors, with_running_sums
from closeline.llm.batches import map_sorted_groups
from closeline.llm.content_parts import (
    PART_TYPE,
    PartRenderer,
    TokenCosts,
    parse_part,
    unescape,
)
from closeline.workspace import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"

SEGMENT_CHARS = 1 << 20

SEGMENT_COLUMNS = (
    "segment int, is_last boolean, formatted string, n_turns long, loss_spans array<struct<start:long,end:long>>,"
    " attachments array<struct<position:long,kind:string,uri:string,n_tokens:long>>, attachment_tokens long"
)
DIGEST_COLUMNS = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long,"
    " n_attachments long, attachment_tokens long"
)

_COUNTS = (
    "n_turns",
    "loss_chars",
    "formatted_chars",
    "n_attachments",
    "attachment_tokens",
)
_PARSED_COLUMNS = f"segment int, is_last boolean, turns binary, loss binary, {' long, '.join(_COUNTS)} long"

_TURN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)


def text_to_parts(text: str | Column) -> Column:
    """Build the `parts` array for a text-only message."""
    null_fields = [F.lit(None)] * (len(StructType.fromDDL(PART_TYPE)) - 2)
    return F.array(
        F.struct(F.lit("text"), F.coalesce(text, F.lit("")), *null_fields).cast(
            PART_TYPE
        )
    )


def format_conversations(
    messages: DataFrame,
    costs: TokenCosts = TokenCosts(),
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Render `messages` (`conv_id`, `turn`, `role`, and `parts`, an array of `PART_TYPE`) by conversation.

    Each output row has `conv_id`, the `formatted` text, `n_turns`, `loss_spans` (the code point ranges of
    assistant content), the ordered `attachments` and their total `attachment_tokens`.
    Rows are numbered by `segment`, and `is_last` marks the final one. A new segment starts after each turn that
    brings the cumulative length, excluding escapes and placeholders, to or past the next multiple of `segment_chars`.
    Conversations large enough to fill a task are rendered in parallel by segment, with identical output.

    Messages are ordered by `turn` (nulls last), then by role and parts. Duplicate rows become separate turns.
    A null role, text, part or parts array is treated as empty, and null `conv_id`s form one conversation.
    Other columns are ignored. Empty input produces empty output.
    """

    def render_conversation(rows: Iterator[dict]) -> Iterator[dict]:
        segment = _Segment(0, costs)
        slot = 0
        running_length = 0
        for message in rows:
            if running_length // segment_chars > slot:
                yield segment.row(is_last=False)
                segment = _Segment(segment.number + 1, costs)
                slot = running_length // segment_chars
            segment.add_turn(message["role"], message["parts"] or [])
            running_length += message["length"]
        yield segment.row(is_last=True)

    def repartition_and_render(df: DataFrame) -> DataFrame:
        return map_sorted_groups(
            df.repartition("conv_id").sortWithinPartitions(*order),
            ["conv_id"],
            render_conversation,
            SEGMENT_COLUMNS,
        )

    order = ["conv_id", F.asc_nulls_last("turn"), "role", "parts"]
    text_length = "aggregate(parts.text, 0L, (so_far, text) -> so_far + coalesce(length(text), 0))"
    messages = messages.selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "parts"
    ).withColumn(
        "length",
        F.length("role")
        + F.expr(f"coalesce({text_length}, 0)")
        + len(f"{TURN_START}\n{TURN_END}"),
    )
    hot_keys = find_hot_keys(messages, ["conv_id"])
    if not hot_keys:
        return repartition_and_render(messages)
    is_hot = F.xxhash64("conv_id").isin(*hot_keys.shares)
    return repartition_and_render(messages.filter(~is_hot)).union(
        _format_large_conversations(
            messages.filter(is_hot), order, costs, segment_chars
        )
    )


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Return the role and unescaped content of each turn. Attachments are left as placeholders."""
    return [
        (unquote(role), unescape(content)) for role, content in _TURN.findall(formatted)
    ]


def compute_digests(segments: DataFrame) -> DataFrame:
    r"""Compute counts and SHA-256 digests for each conversation by parsing its formatted text.

    `turns_sha256` hashes `role\ncontent\n` for each parsed turn, and `loss_sha256` hashes the unescaped
    text selected by the loss mask. Compare them with the source to verify that formatting was lossless.
    `segments` may be unordered, as when read from a table; a missing or duplicate segment raises an error.
    Null `conv_id`s form one conversation, and an empty mask hashes as an empty byte string. Other columns
    are ignored. Empty input produces empty output.

    Segments are parsed before the shuffle. Text is shuffled only for multi-segment conversations,
    because their bytes must be hashed in order.
    """

    def hash_conversation(rows: Iterator[dict]) -> Iterator[dict]:
        turns_hash, loss_hash, totals = (
            hashlib.sha256(),
            hashlib.sha256(),
            dict.fromkeys(_COUNTS, 0),
        )
        for index, row in enumerate(rows):
            if row["segment"] != index:
                raise ValueError(
                    f"a segment of conversation {row['conv_id']} is missing or repeated"
                )
            turns_hash.update(row["turns"])
            loss_hash.update(row["loss"])
            totals = {name: total + row[name] for name, total in totals.items()}
        if not row["is_last"]:
            raise ValueError(
                f"the last segment of conversation {row['conv_id']} is missing"
            )
        turns_digest, loss_digest = (
            (turns_hash.digest(), loss_hash.digest())
            if index
            else (row["turns"], row["loss"])
        )
        yield {
            **totals,
            "turns_sha256": turns_digest.hex(),
            "loss_sha256": loss_digest.hex(),
        }

    parsed = map_sorted_groups(
        segments, ["conv_id"], partial(map, _parse_segment), _PARSED_COLUMNS
    )
    sorted_segments = parsed.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return map_sorted_groups(
        sorted_segments, ["conv_id"], hash_conversation, DIGEST_COLUMNS
    )


def _parse_segment(row: dict) -> dict:
    """Return a segment's counts and its `turns` and `loss` bytes, pre-hashed for single-segment conversations."""
    formatted = row["formatted"]
    is_only_segment = row["segment"] == 0 and row["is_last"]
    turns = [f"{role}\n{content}\n" for role, content in parse_turns(formatted)]
    loss_text = "".join(
        unescape(formatted[span["start"] : span["end"]]) for span in row["loss_spans"]
    )
    payloads = {"turns": "".join(turns).encode(), "loss": loss_text.encode()}
    return {
        **{name: row[name] for name in ("segment", "is_last", "attachment_tokens")},
        **{
            name: hashlib.sha256(payload).digest() if is_only_segment else payload
            for name, payload in payloads.items()
        },
        "n_turns": len(turns),
        "loss_chars": len(loss_text),
        "formatted_chars": len(formatted),
        "n_attachments": len(row["attachments"]),
    }


def _format_large_conversations(
    messages: DataFrame, order: list, costs: TokenCosts, segment_chars: int
) -> DataFrame:
    """Render large conversations in parallel, assigning messages to segments by a distributed running sum of lengths."""

    def render_segment(rows: Iterator[dict]) -> Iterator[dict]:
        segment = _Segment(0, costs)
        for message in rows:
            segment.add_turn(message["role"], message["parts"] or [])
        yield {**segment.row(message["is_last"]), "segment": message["number"] - 1}

    # Duplicate messages are interchangeable, so the source partition id is a safe tiebreaker.
    keyed = messages.withColumns(
        {"conversation": F.struct("conv_id"), "copy": F.spark_partition_id()}
    )
    with_offsets = with_running_sums(
        keyed, ["conversation"], [*order, "copy"], {"end": "length"}
    )
    with_slots = materialize(
        with_offsets.withColumn("slot", F.expr(f"(end - length) div {segment_chars}"))
    )
    segment_key = ["conversation", "slot"]
    segment_numbers = with_neighbors(
        with_slots.select(segment_key), ["conversation"], "slot"
    )
    numbered = with_slots.join(
        segment_numbers.selectExpr(*segment_key, "number", "after IS NULL AS is_last"),
        segment_key,
    )
    partitioned = numbered.repartition(*segment_key).sortWithinPartitions(
        *segment_key, "end"
    )
    return map_sorted_groups(
        partitioned, ["conv_id", "slot"], render_segment, SEGMENT_COLUMNS
    ).drop("slot")


class _Segment:
    def __init__(self, number: int, costs: TokenCosts):
        self.number = number
        self.output = PartRenderer(costs)
        self.n_turns, self.loss_spans = 0, []

    def add_turn(self, role: str, parts: list[dict | None]) -> None:
        header = f"{TURN_START}{quote(role)}\n"
        start = self.output.write(header) + len(header)
        for fields in filter(None, parts):
            parse_part(fields).accept(self.output)
        end = self.output.write(TURN_END)
        if role == TRAINED_ROLE and end > start:
            self.loss_spans.append((start, end))
        self.n_turns += 1

    def row(self, is_last: bool) -> dict:
        return {
            "segment": self.number,
            "is_last": is_last,
            "formatted": self.output.text(),
            "n_turns": self.n_turns,
            "loss_spans": self.loss_spans,
            "attachments": self.output.attachments,
            "attachment_tokens": sum(
                attachment.n_tokens for attachment in self.output.attachments
            ),
        }
