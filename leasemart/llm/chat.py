"""Render each conversation once per participant, with that participant as the assistant.

The other participants become named users, so an n-party conversation yields training examples for n roles. Implemented
entirely in Spark SQL; no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    isnull,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from leasemart.operators.numbering import number_rows
from leasemart.operators.sizing import broadcast_ids_if_small, broadcast_if_small
from leasemart.storage.scratch import ScratchFolder

MAX_TURNS = 512
SYSTEM_SPEAKER = "system"
UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: `start`, the role, a newline, the text, `end` and a newline. User roles include the speaker name."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    system: str = "system"
    assistant: str = "assistant"
    named_user: str = "user name="


def render_perspectives(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    conversation_column: str = "conv_id",
    order_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Return one row per `conv_id`, `part` and `perspective`, with `n_turns`, the rendered `text` and `loss_spans`.

    Each loss span is a zero-based character range [`start`, `end`) covering one of the participant's messages and its
    end marker. Everything else is masked. The `system` speaker keeps its role and has no perspective. Conversations
    longer than `max_turns` are split into parts of that many turns to bound task memory. Every part is rendered for
    every participant, with no spans if they don't speak in it. Later parts are prefixed with the first and the most
    recent preceding system turns, and with the immediately preceding turn. This context is masked and excluded from
    `n_turns`, so concatenating the last `n_turns` turns of each part reconstructs the conversation.

    Turns are sorted by `order_column` with nulls last, then by speaker and text; rows are not deduplicated. A null
    speaker becomes `unknown`, a null text becomes empty, and turns with a null conversation id are grouped together.
    Markers inside a text or name are escaped with a space to prevent turn injection. Other columns are ignored.
    """
    speaker = regexp_replace(coalesce(speaker_column, lit(UNKNOWN_SPEAKER)), r"\R", " ")
    cleaned = turns.select(
        struct(col(conversation_column).alias("conv_id")).alias("conversation"),
        struct(
            isnull(order_column).alias("is_unknown"), col(order_column).alias("number")
        ).alias("place"),
        _strip_markers(speaker, template).alias("speaker"),
        _strip_markers(coalesce(text_column, lit("")), template).alias("text"),
    )

    def render_turn(turn: Column) -> Column:
        is_assistant = turn["speaker"] == col("perspective")
        role = (
            when(is_assistant, template.assistant)
            .when(turn["speaker"] == SYSTEM_SPEAKER, template.system)
            .otherwise(concat(lit(template.named_user), turn["speaker"]))
        )
        text = concat(
            lit(template.start), role, lit("\n"), turn["text"], lit(f"{template.end}\n")
        )
        n_loss_chars = when(
            is_assistant & turn["is_new"], length(turn["text"]) + len(template.end)
        )
        return struct(text.alias("text"), n_loss_chars.alias("n_loss"))

    perspectives = _parts_by_perspective(cleaned, max_turns)
    return perspectives.withColumn("rendered", transform("turns", render_turn)).select(
        "conversation.conv_id",
        "part",
        "perspective",
        size(array_remove("turns.is_new", False)).alias("n_turns"),
        array_join("rendered.text", "").alias("text"),
        _loss_spans(col("rendered")).alias("loss_spans"),
    )


def _strip_markers(text: Column, template: ChatTemplate) -> Column:
    for marker in (template.start, template.end):
        text = regexp_replace(text, rf"\Q{marker[:1]}\E(?=\Q{marker[1:]}\E)", "$0 ")
    return text


def _parts_by_perspective(turns: DataFrame, max_turns: int) -> DataFrame:
    """Return the sorted `turns` of each `part`, repeated for every `perspective` in the conversation.

    Only conversations longer than `max_turns` need row numbers to assign parts, so only those are range-sorted.
    """
    scratch = ScratchFolder.until_exit(turns.sparkSession)
    oversized = scratch.keep(
        turns.groupBy("conversation")
        .count()
        .filter(col("count") > max_turns)
        .drop("count")
    )
    n_oversized = oversized.count()
    oversized = broadcast_ids_if_small(oversized, n_oversized)
    within_limit = turns.join(oversized, "conversation", "left_anti")
    unsplit = _collect_turns(
        within_limit.withColumns({"part": lit(0).cast("long"), "is_new": lit(True)})
    )
    unsplit = unsplit.withColumn(
        "perspective", explode(array_except("turns.speaker", lit([SYSTEM_SPEAKER])))
    )
    if not n_oversized:
        return unsplit

    numbered = number_rows(
        turns.join(oversized, "conversation", "left_semi"), turns.columns, scratch
    )
    first_ids = broadcast_ids_if_small(
        numbered.groupBy("conversation").agg(F.min("id").alias("first_id")), n_oversized
    )
    part = floor((col("id") - col("first_id")) / max_turns)
    turns_with_part = numbered.join(first_ids, "conversation").select(
        *numbered.columns, part.alias("part")
    )
    context = numbered.join(_context_ids(turns_with_part), "id").withColumn(
        "is_new", lit(False)
    )
    parts = _collect_turns(
        turns_with_part.withColumn("is_new", lit(True)).unionByName(context)
    )
    speakers = numbered.select(
        "conversation", col("speaker").alias("perspective")
    ).distinct()
    participants = scratch.keep(speakers.filter(col("perspective") != SYSTEM_SPEAKER))
    return unsplit.unionByName(
        parts.join(broadcast_if_small(participants), "conversation")
    )


def _context_ids(turns: DataFrame) -> DataFrame:
    """Return the `id`s of the context turns to prepend to each `part`. The window runs over only one row per part."""
    system_id = when(col("speaker") == SYSTEM_SPEAKER, col("id"))
    parts = turns.groupBy("conversation", "part").agg(
        F.min(system_id).alias("first_system"),
        F.max(system_id).alias("last_system"),
        F.max("id").alias("last"),
    )
    preceding = (
        Window.partitionBy("conversation")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ids = array(
        *(
            agg.over(preceding)
            for agg in (F.min("first_system"), F.max("last_system"), F.max("last"))
        )
    )
    return (
        parts.withColumn("ids", ids)
        .select("part", explode(array_distinct("ids")).alias("id"))
        .dropna()
    )


def _collect_turns(turns: DataFrame) -> DataFrame:
    sorted_turns = sort_array(
        collect_list(struct("is_new", "place", "speaker", "text"))
    )
    return turns.groupBy("conversation", "part").agg(sorted_turns.alias("turns"))


def _loss_spans(rendered_turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        n_chars = acc["n_chars"] + length(turn["text"])
        span = struct(
            (n_chars - 1 - turn["n_loss"]).alias("start"), (n_chars - 1).alias("end")
        )
        spans = when(turn["n_loss"].isNull(), acc["spans"]).otherwise(
            concat(acc["spans"], array(span))
        )
        return struct(n_chars.alias("n_chars"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start long, end long>>")
    initial_value = struct(
        lit(0).cast("long").alias("n_chars"), empty_spans.alias("spans")
    )
    return aggregate(rendered_turns, initial_value, accumulate_spans)["spans"]
