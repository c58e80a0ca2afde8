"""Format chosen/rejected conversation pairs for preference training.

Uses only native Spark expressions, with no Python UDFs. `format_pairs` takes one row per pair.
`format_conversations` takes one row per turn and supports conversations of any length.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_max,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    nullif,
    regexp_replace,
    repeat,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    zip_with,
)

from txwatch.functions.columns import all_of, evaluate_once
from txwatch.storage.scratch import materialize

TURNS_PER_PART = 1024

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template for rendering turns. Defaults to ChatML.

    A turn is rendered as `turn_start`, role, `role_end`, text, `turn_end` and `separator`.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"
    default_role: str = "user"

    def render(self, turn: Column) -> Column:
        return concat(
            self._heading(turn), turn["text"], lit(self.turn_end + self.separator)
        )

    def mask(self, turn: Column) -> Column:
        """Return the loss mask: 1 for each rendered character to train on, 0 otherwise."""
        mask_bit = when(turn["role"] == self.trained_role, "1").otherwise("0")
        return concat(
            repeat(lit("0"), length(self._heading(turn))),
            repeat(mask_bit, length(turn["text"]) + len(self.turn_end)),
            lit("0" * len(self.separator)),
        )

    def tidy(self, turn: Column) -> Column:
        """Normalize a turn and escape template markers for comparison and rendering."""
        role = nullif(lower(regexp_replace(turn["role"], r"\s+", "")), lit(""))
        return struct(
            self._defused(coalesce(role, lit(self.default_role))).alias("role"),
            self._defused(coalesce(turn["text"], lit(""))).alias("text"),
        )

    def _heading(self, turn: Column) -> Column:
        return concat(lit(self.turn_start), turn["role"], lit(self.role_end))

    def _defused(self, text: Column) -> Column:
        for marker in (self.turn_start, self.turn_end):
            if re.match(r"\S\S", marker):
                first_char_pattern = (
                    f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
                )
                text = regexp_replace(text, first_char_pattern, "$0 ")
        return text


def format_conversations(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    id_column: str = "conv_id",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply `gather_turns` to both inputs, join them by conversation, then apply `format_parts`.

    A conversation present in only one input is paired with an empty conversation.
    """
    chosen, rejected = (
        gather_turns(turns, id_column, turns_per_part).withColumnRenamed("turns", side)
        for side, turns in zip(_SIDES, (chosen, rejected), strict=True)
    )
    return format_parts(
        chosen.join(rejected, [id_column, "part"], "full"), template, id_column
    )


def gather_turns(
    turns: DataFrame, id_column: str = "conv_id", turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Collect each conversation's `turns` into arrays of (`role`, `text`), ordered by `turn`.

    Each output row is one zero-based `part` of at most `turns_per_part` turns. The id column is
    scanned eagerly, so turn numbering can be skipped when every conversation fits in one part.

    Duplicate rows are removed. Turns with a null `turn` sort last, and ties are broken by role
    and text. Rows with a null conversation id are dropped.
    """
    if turns_per_part < 1:
        raise ValueError("A part needs at least one turn")
    sort_key = struct(isnull("turn").alias("is_last"), "turn", "role", "text")
    turns = turns.filter(isnotnull(id_column)).select(
        col(id_column).alias("id"), sort_key.alias("turn")
    )
    if turns.groupBy("id").count().filter(col("count") > turns_per_part).isEmpty():
        turns = turns.withColumn("part", lit(0).cast("long"))
    else:
        turns = _with_turn_positions(turns).withColumn(
            "part", expr(f"position div {turns_per_part}")
        )
    parts = turns.groupBy("id", "part").agg(
        sort_array(collect_set("turn")).alias("turns")
    )
    turns_sql = "transform(turns, turn -> struct(turn.role AS role, turn.text AS text))"
    return parts.select(
        col("id").alias(id_column), "part", expr(turns_sql).alias("turns")
    )


def format_pairs(pairs: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Split `chosen` and `rejected`, arrays of (`role`, `text`), into a prompt and completions.

    `prompt` is the longest common prefix, `prompt_turns` turns long, rendered once. `chosen` and
    `rejected` become the rendered completions. `chosen_mask` and `rejected_mask` are per-character
    loss masks, set to 1 on the text and end marker of the trained role's turns. `is_trainable` is
    true if both completions contain such a turn, so it is false for identical conversations.
    Existing columns with these names are overwritten; all other columns and all rows are kept.

    Null conversations and null texts are treated as empty. Roles are normalized for case and
    whitespace, and a missing role falls back to the template's default. Template markers inside a
    text are escaped by inserting a space, so a text cannot terminate its own turn.
    """
    template = template or ChatTemplate()
    split = _normalize_pairs(pairs, template).withColumn(
        "prompt_turns", _common_prefix_length()
    )
    return _render_pairs(
        split.withColumn("is_trainable", _both_have_responses(template)), template
    )


def format_parts(
    parts: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    id_column: str = "conv_id",
) -> DataFrame:
    """Like `format_pairs`, but for pairs split into one row per `part` by `gather_turns`.

    Concatenating the prompts, completions and masks in part order gives those of the full pair,
    and `prompt_turns` sums to its total. `is_trainable` applies to the full pair.
    """
    normalized = _normalize_pairs(parts, template)
    multipart_ids = parts.filter("part = 1").select(id_column)
    multipart_stats = _aggregate_across_parts(normalized, multipart_ids, template)
    split = (
        normalized.join(multipart_stats, [id_column, "part"], "left")
        .withColumn("prompt_turns", coalesce("prompt_turns", _common_prefix_length()))
        .withColumn(
            "is_trainable", coalesce("is_trainable", _both_have_responses(template))
        )
    )
    return _render_pairs(split, template)


def _with_turn_positions(turns: DataFrame) -> DataFrame:
    """Deduplicate turns and add their zero-based `position` within the conversation.

    Range partitioning spreads the sort of a long conversation across tasks.
    """
    partitioned = turns.distinct().repartitionByRange("id", "turn")
    # Range boundaries are sampled, so materialize to give both consumers the same partitioning.
    ranged = materialize(partitioned.withColumn("range", spark_partition_id()))
    cum_count = F.sum("count").over(Window.partitionBy("id").orderBy("range"))
    offsets = (
        ranged.groupBy("id", "range")
        .count()
        .withColumn("base", cum_count - col("count"))
    )
    row_index = row_number().over(Window.partitionBy("id", "range").orderBy("turn")) - 1
    return ranged.join(offsets, ["id", "range"]).withColumn(
        "position", col("base") + row_index
    )


def _aggregate_across_parts(
    parts: DataFrame, ids: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Compute `prompt_turns` and `is_trainable` for each part of the pairs in `ids`.

    Only a small summary of each part is aggregated.
    """
    (id_column,) = ids.columns
    summaries = parts.select(
        id_column,
        "part",
        _common_prefix_length().alias("prompt_turns"),
        (_get_turns("chosen") != _get_turns("rejected")).alias("differs"),
        *(_last_response_position(side, template).alias(side) for side in _SIDES),
    )
    by_pair = Window.partitionBy(id_column)
    is_after_prefix = col("part") > F.min(when(col("differs"), col("part"))).over(
        by_pair
    )
    has_response = (
        bool_or(col(side) > col("prompt_turns")).over(by_pair) for side in _SIDES
    )
    return (
        summaries.join(ids, id_column, "left_semi")
        .withColumn(
            "prompt_turns", when(is_after_prefix, 0).otherwise(col("prompt_turns"))
        )
        .select(
            id_column,
            "part",
            "prompt_turns",
            all_of(has_response).alias("is_trainable"),
        )
    )


def _normalize_pairs(pairs: DataFrame, template: ChatTemplate) -> DataFrame:
    """Normalize both sides, nesting them temporarily in `chosen` to avoid name collisions."""
    sides = (
        transform(coalesce(side, array()), template.tidy).alias(side) for side in _SIDES
    )
    return pairs.drop("prompt_turns", "is_trainable").withColumn(
        "chosen", evaluate_once(struct(*sides))
    )


def _get_turns(side: str) -> Column:
    return col("chosen")[side]


def _common_prefix_length() -> Column:
    matches = zip_with(*map(_get_turns, _SIDES), lambda a, b: a.eqNullSafe(b))
    return (array_position(array_append(matches, False), False) - 1).cast("int")


def _last_response_position(side: str, template: ChatTemplate) -> Column:
    """Return the one-based position of a side's last turn in the trained role, or 0 if none."""
    positions = transform(
        _get_turns(side),
        lambda turn, index: when(turn["role"] == template.trained_role, index + 1),
    )
    return coalesce(array_max(positions), lit(0))


def _both_have_responses(template: ChatTemplate) -> Column:
    return all_of(
        _last_response_position(side, template) > col("prompt_turns") for side in _SIDES
    )


def _render_pairs(pairs: DataFrame, template: ChatTemplate) -> DataFrame:
    def concat_turns(turns: Column, formatter: Callable[[Column], Column]) -> Column:
        return array_join(transform(turns, formatter), "")

    n_shared = col("prompt_turns")
    columns = {
        "prompt": concat_turns(
            F.slice(_get_turns("chosen"), 1, n_shared), template.render
        )
    }
    for side in _SIDES:
        completion = F.slice(_get_turns(side), n_shared + 1, size(_get_turns(side)))
        columns[side] = concat_turns(completion, template.render)
        columns[f"{side}_mask"] = concat_turns(completion, template.mask)
    return pairs.withColumns(columns)
