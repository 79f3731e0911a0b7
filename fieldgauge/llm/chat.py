"""Format conversations for training, with a loss mask flag on each text segment."""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    floor,
    lag,
    lit,
    regexp_replace,
    replace,
    row_number,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fieldgauge.llm.batches import slice_batches, to_batches
from fieldgauge.plans.joins import LookupTable

START_STATE = None
# State machine for turn order: maps the previous role to the roles that may follow it.
ROLE_TRANSITIONS = {
    START_STATE: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant", "tool"),
}

_SUMMARY_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "in_order": pa.bool_(),
        "complete": pa.bool_(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the allowed role transitions, the turn delimiters and the roles to train on.

    A turn is ``opening``, role, ``after_role``, text, ``closing`` and ``after_turn``. Roles and
    texts are escaped by doubling backslashes and inserting one after the first character of
    ``opening``, ``closing`` and any ``reserved`` string. Content therefore cannot be mistaken for
    a control token, and is restored by reading the character after each backslash literally.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"
    reserved: Sequence[str] = ("<|startoftext|>", "<|endoftext|>")
    trained_roles: Sequence[str] = ("assistant",)
    train_on_closing: bool = False
    transitions: Mapping[str | None, Sequence[str]] = field(
        default_factory=ROLE_TRANSITIONS.copy
    )
    final_roles: Sequence[str] = ("assistant",)

    def __post_init__(self) -> None:
        if len(self.after_role) != 1 or self.after_role in "\\" + "".join(
            self.controls
        ):
            raise ValueError("after_role must be one character that nothing else uses")
        for token in self.controls:
            # If a token's suffix is also its prefix, the preceding text could form a false match.
            overlaps = any(token.startswith(token[i:]) for i in range(1, len(token)))
            if len(token) < 2 or "\\" in token or overlaps:
                raise ValueError(f"{token!r} cannot be told apart from escaped text")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.opening, self.closing, *self.reserved

    def segments(self, role: Column, text: Column) -> Column:
        """Format one turn as an array of structs with ``text`` and ``loss`` fields."""
        token_patterns = (
            f"\\Q{token[0]}\\E(?=\\Q{token[1:]}\\E)" for token in self.controls
        )
        pattern = "|".join([r"\\", *token_patterns])
        escaped_role, escaped_text = (
            regexp_replace(part, pattern, r"$0\\") for part in (role, text)
        )
        escaped_role = replace(
            escaped_role, lit(self.after_role), lit("\\" + self.after_role)
        )
        is_trained_role = role.isin(*self.trained_roles)
        parts = [
            (concat(lit(self.opening), escaped_role, lit(self.after_role)), lit(False)),
            (escaped_text, is_trained_role),
            (lit(self.closing), is_trained_role & lit(self.train_on_closing)),
            (lit(self.after_turn), lit(False)),
        ]
        return array(
            *(struct(part.alias("text"), loss.alias("loss")) for part, loss in parts)
        )

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether the transition from ``state`` to ``role`` is allowed."""
        transition_checks = (
            when(state.eqNullSafe(from_state), role.isin(*next_roles))
            for from_state, next_roles in self.transitions.items()
        )
        return coalesce(*transition_checks, lit(False))

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse formatted text into ``(role, text)`` pairs using only the delimiters."""
        *turns, remainder = formatted.split(self.closing + self.after_turn)
        separator = re.escape(self.after_role)
        turn_pattern = (
            rf"(?s){re.escape(self.opening)}((?:\\.|[^\\{separator}])*+){separator}(.*)"
        )
        matches = [re.fullmatch(turn_pattern, turn) for turn in turns]
        if remainder or not all(matches):
            raise ValueError("the text was not formatted with this template")
        return [(unescape(match[1]), unescape(match[2])) for match in matches]


def unescape(text: str) -> str:
    """Remove the backslash escaping added to a role or text during formatting."""
    return re.sub(r"(?s)\\(.)", r"\1", text)


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), block_turns: int = 4096
) -> DataFrame:
    """Apply the chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns each row's ``conv_id``, zero-based ``position``, ``role``, ``segments``, ``in_order``
    (its role may follow the previous one) and ``may_end`` (it is a valid final turn). An
    out-of-order turn is flagged but still formatted, and the state machine continues from its role.

    Rows are ordered by turn (nulls last), then role and text; duplicates are kept. A null role or
    text is treated as empty, rows with a null id form one conversation, and other columns are
    ignored. Conversations are partitioned into blocks of ``block_turns`` turn numbers, each
    starting from the previous block's final state, so very long ones are spread across tasks.
    """
    turn = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    turns = turns.select(
        col("conv_id").cast("long").alias("conv_id"),
        floor(turn / block_turns).alias("block"),
        turn.alias("turn"),
        *(expr(f"ifnull(string({name}), '') AS {name}") for name in ("role", "text")),
    )
    conversation_window = Window.partitionBy("conv_id").orderBy("block")
    block_starts = turns.groupBy("conv_id", "block").agg(
        lag(F.max(struct("turn", "role"))["role"])
        .over(conversation_window)
        .alias("first_state"),
        (F.sum(count("*")).over(conversation_window) - count("*")).alias("earlier"),
    )
    block_lookup = LookupTable(block_starts.where("earlier > 0"), ["conv_id", "block"])

    role = col("role")
    block_window = Window.partitionBy("conv_id", "block").orderBy(
        "turn", "role", "text"
    )
    previous_role = coalesce(lag(role).over(block_window), "first_state")
    return block_lookup.join(turns, "left").select(
        "conv_id",
        (coalesce("earlier", lit(0)) + row_number().over(block_window) - 1).alias(
            "position"
        ),
        "role",
        template.segments(role, col("text")).alias("segments"),
        template.allows(previous_role, role).alias("in_order"),
        role.isin(*template.final_roles).alias("may_end"),
    )


def summarize_formatted_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Re-parse formatted conversations and compute counts and checksums of their training text.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of newline-terminated roles and texts),
    ``loss_chars`` and ``loss_sha256`` (of the unescaped text included in the loss),
    ``formatted_chars``, whether all turns are ``in_order``, and whether it is ``complete``.
    Hashing is sequential, so each conversation is streamed through a single task, turn by turn.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in slice_batches(batches) for row in batch.to_pylist())
        conversations = groupby(rows, lambda row: row["conv_id"])
        summaries = (
            _summarize_conversation(conv_id, turns, template)
            for conv_id, turns in conversations
        )
        return to_batches(summaries, _SUMMARY_SCHEMA)

    turn_texts = formatted.selectExpr(
        *("conv_id", "position", "in_order", "may_end"),
        "concat_ws('', segments.text) AS text",
        "concat_ws('', filter(segments, segment -> segment.loss).text) AS trained",
    )
    sorted_turns = turn_texts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    return sorted_turns.mapInArrow(
        summarize_partition, from_arrow_schema(_SUMMARY_SCHEMA)
    )


def _summarize_conversation(
    conv_id: int | None, rows: Iterable[dict], template: ChatTemplate
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    summary = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0, "in_order": True}
    for row in rows:
        for role, text in template.parse(row["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            summary["n_turns"] += 1
        loss_text = unescape(row["trained"])
        loss_hash.update(loss_text.encode())
        summary["loss_chars"] += len(loss_text)
        summary["formatted_chars"] += len(row["text"])
        summary["in_order"] &= row["in_order"]
        summary["complete"] = row["may_end"]
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **summary, **digests}
