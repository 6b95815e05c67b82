"""Convert multi-speaker conversations into chat training examples, one per speaker's perspective.

Uses only built-in Spark expressions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from tagtrail.llm.tables import Workspace, broadcast_if_small, with_row_position
from tagtrail.operators.relational import join_aggregated, with_group_aggregates

MESSAGES_PER_PART = 512

_MESSAGE_SORT_COLUMNS = ("is_unnumbered", "turn", "speaker", "content")


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each message as `{start}{header}\\n{content}{end}\\n`. Defaults to the ChatML markers."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    system: str = "system"
    unnamed: str = "unknown"

    def escaped(self, text: Column) -> Column:
        """Escape markers in `text` by inserting a space after their first character, to prevent message injection."""
        for marker in (self.start, self.end):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text

    def opening(self, speaker: Column, perspective: Column) -> Column:
        """Return the message prefix: the start marker and the speaker's role from the given perspective."""
        header = (
            when(speaker == perspective, "assistant")
            .when(speaker == self.system, "system")
            .otherwise(
                concat(
                    lit("user name="), self.escaped(translate(speaker, "\r\n", "  "))
                )
            )
        )
        return concat(lit(self.start), header, lit("\n"))


def render_perspectives(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Render each conversation (`conv_id`, `turn`, `role`, `text`) once per participant.

    The participants are the distinct non-system roles. In a participant's `perspective` they are the assistant and
    everyone else is a named user. Returns `conv_id`, `perspective`, `part`, `n_messages`, `text` and `mask`. The loss
    mask lists the spans to train on (`start` inclusive, `end` exclusive, in code points), which cover the content and
    end marker of each of the participant's own messages.

    A conversation with more than `messages_per_part` messages is split into consecutive parts, numbered from 0, whose
    texts concatenate to the full conversation; no task holds more than one of its parts at a time. Messages are ordered
    by turn, nulls last, with ties broken by role and then text. Duplicate rows are kept. A null role defaults to
    `template.unnamed` and a null text to an empty string. Rows with a null `conv_id` are dropped, and system-only
    conversations produce no rows. Other columns are ignored, and empty input gives an empty result.
    """
    workspace = Workspace(messages.sparkSession)
    normalised_df = messages.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        col("turn").isNull().alias("is_unnumbered"),
        "turn",
        coalesce("role", lit(template.unnamed)).alias("speaker"),
        coalesce("text", lit("")).alias("content"),
    )
    message_counts = normalised_df.groupBy("conv_id").count()
    long_conv_ids = broadcast_if_small(
        workspace.save(
            message_counts.filter(col("count") > messages_per_part).select("conv_id")
        )
    )
    views = _build_full_views(normalised_df.join(long_conv_ids, "conv_id", "left_anti"))
    if not long_conv_ids.isEmpty():
        long_conv_df = normalised_df.join(long_conv_ids, "conv_id", "left_semi")
        views = views.unionByName(
            _build_chunked_views(long_conv_df, messages_per_part, workspace)
        )
    return _render_views(views.filter(col("perspective") != template.system), template)


def _collect_dialogue() -> Column:
    return sort_array(collect_list(struct(*_MESSAGE_SORT_COLUMNS))).alias("dialogue")


def _build_full_views(messages: DataFrame) -> DataFrame:
    dialogues = (
        messages.groupBy("conv_id").agg(_collect_dialogue()).withColumn("part", lit(0))
    )
    return dialogues.withColumn(
        "perspective", explode(array_distinct("dialogue.speaker"))
    )


def _build_chunked_views(
    messages: DataFrame, messages_per_part: int, workspace: Workspace
) -> DataFrame:
    # A unique tie-breaker lets range partitioning split a heavily duplicated message across partitions.
    with_ids_df = workspace.save(
        messages.withColumn("copy", monotonically_increasing_id())
    )
    ordered_df = with_row_position(
        with_ids_df, ["conv_id", *_MESSAGE_SORT_COLUMNS, "copy"], workspace
    )
    with_offsets_df = with_group_aggregates(
        ordered_df, ["conv_id"], F.min("position").alias("first")
    )
    part = floor((col("position") - col("first")) / messages_per_part).cast("int")
    dialogues = with_offsets_df.groupBy("conv_id", part.alias("part")).agg(
        _collect_dialogue()
    )
    participants = ordered_df.select(
        "conv_id", col("speaker").alias("perspective")
    ).distinct()
    return join_aggregated(dialogues, participants, ["conv_id"])


def _render_views(views: DataFrame, template: ChatTemplate) -> DataFrame:
    perspective = col("perspective")

    def render_message(message: Column) -> Column:
        return struct(
            template.opening(message["speaker"], perspective).alias("opening"),
            concat(template.escaped(message["content"]), lit(template.end)).alias(
                "body"
            ),
            (message["speaker"] == perspective).alias("is_own"),
        )

    def accumulate_mask(acc: Column, message: Column) -> Column:
        start = acc["length"] + length(message["opening"])
        end = start + length(message["body"])
        span = array(struct(start.alias("start"), end.alias("end")))
        mask = when(message["is_own"], concat(acc["mask"], span)).otherwise(acc["mask"])
        return struct((end + 1).alias("length"), mask.alias("mask"))

    initial_acc = struct(lit(0), array()).cast(
        "struct<length bigint, mask array<struct<start bigint, end bigint>>>"
    )
    lines = transform(
        "seen", lambda message: concat(message["opening"], message["body"], lit("\n"))
    )
    return views.withColumn("seen", transform("dialogue", render_message)).select(
        "conv_id",
        "perspective",
        "part",
        size("seen").alias("n_messages"),
        array_join(lines, "").alias("text"),
        aggregate("seen", initial_acc, accumulate_mask)["mask"].alias("mask"),
    )
