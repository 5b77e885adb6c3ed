"""Format preference pairs as a prompt and two masked completions, using only Spark built-ins."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    floor,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

SIDES = ("chosen", "rejected")

# Conversations spanning more turn numbers than this are split into multiple rows.
TURNS_PER_PART = 512


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the turn format and which roles contribute to the loss. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    missing_role: str = "unknown"

    def header(self, turn: Column) -> Column:
        return concat(lit(self.before_role), turn["role"], lit(self.after_role))

    def body(self, turn: Column) -> Column:
        return concat(turn["text"], lit(self.end_of_turn))

    def render(self, turns: Column) -> Column:
        def render_turn(turn: Column) -> Column:
            return concat(self.header(turn), self.body(turn), lit(self.after_turn))

        return array_join(transform(turns, render_turn), "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask: the spans of ``trained_roles`` turn bodies in `render`'s output."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["length"] + length(self.header(turn))
            end = start + length(self.body(turn))
            spans = acc["spans"]
            appended = array_append(
                spans, struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn["role"].isin(*self.trained_roles), appended).otherwise(
                spans
            )
            return struct(
                (end + len(self.after_turn)).alias("length"), spans.alias("spans")
            )

        empty_spans = array().cast("array<struct<start: int, end: int>>")
        initial = struct(lit(0).alias("length"), empty_spans.alias("spans"))
        return aggregate(turns, initial, accumulate_spans)["spans"]


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    id_column: str = "conv_id",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the chosen and rejected versions of each conversation for preference training.

    Both inputs have one row per turn: an id, ``turn``, ``role`` and ``text``. The longest common
    prefix of turns, compared by role and text, is rendered once as ``prompt`` and counted in
    ``prompt_turns``. The remaining turns form the ``chosen`` and ``rejected`` completions.
    ``chosen_mask`` and ``rejected_mask`` list the half-open spans, as zero-based code point
    offsets, that the loss covers: the text and end marker of each turn by a trained role.

    To bound the size of each group, conversations are split into one row per ``turns_per_part``
    turn numbers, indexed by ``part``. Concatenating a column in part order gives its full text. A
    typical conversation has only part 0; longer ones must use the same turn numbers on both sides.

    Input rows are deduplicated. Ties on turn number are broken by role and text, and a null turn
    number sorts first in part 0. Null text is treated as empty, a null role defaults to the
    template's ``missing_role``, and null ids form one conversation. Identical versions have empty
    completions, and a missing version has no turns. Other columns are ignored.
    """
    part = coalesce(floor(col("turn") / turns_per_part), lit(0))
    columns = [
        struct(col(id_column).alias("conv_id"), part.alias("part")).alias("key"),
        "turn",
        coalesce("role", lit(template.missing_role)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    ]
    turns = chosen.select(*columns, lit("chosen").alias("side"))
    turns = turns.union(rejected.select(*columns, lit("rejected")))

    parts = _collect_turns(turns).join(
        _find_diverged_parts(turns).hint("shuffle_hash"), "key", "left"
    )
    turn_matches = zip_with(*SIDES, lambda left, right: left.eqNullSafe(right))
    prefix_length = array_position(array_append(turn_matches, False), False) - 1
    prompt_turns = when(col("split"), 0).otherwise(prefix_length)
    parts = parts.withColumn("prompt_turns", prompt_turns.cast("int"))

    prompt = F.slice("chosen", 1, "prompt_turns")
    completions = {
        side: F.slice(side, col("prompt_turns") + 1, size(side)) for side in SIDES
    }
    return parts.select(
        "key.*",
        "prompt_turns",
        template.render(prompt).alias("prompt"),
        *[template.render(completions[side]).alias(side) for side in SIDES],
        *[template.mask(completions[side]).alias(f"{side}_mask") for side in SIDES],
    )


def _collect_turns(turns: DataFrame) -> DataFrame:
    """Collect each part's distinct turns into one ordered array of (role, text) per side."""

    def collect_side(side: str) -> Column:
        deduped = collect_set(when(col("side") == side, struct("turn", "role", "text")))
        return transform(
            sort_array(deduped), lambda turn: turn.dropFields("turn")
        ).alias(side)

    return turns.groupBy("key").agg(*map(collect_side, SIDES))


def _find_diverged_parts(turns: DataFrame) -> DataFrame:
    """Return the parts whose two sides diverged in an earlier part, comparing texts by hash."""
    digests = _collect_turns(turns.withColumn("text", xxhash64("text")))
    differences = digests.select(
        "key", (col("chosen") != col("rejected")).alias("differs")
    )
    window = Window.partitionBy("key.conv_id").orderBy("key.part")
    has_diverged = bool_or("differs").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return differences.select("key", has_diverged.alias("split")).filter("split")
