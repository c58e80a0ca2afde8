"""Named data-quality rules: drop or flag failing rows, and count passes and failures."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat_ws,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from txwatch.functions.columns import all_of


@dataclass(frozen=True)
class Expectation:
    """A SQL condition that rows should meet. A null result is a failure."""

    name: str
    condition: str
    action: Literal["drop", "warn"]

    def __post_init__(self) -> None:
        if self.action not in ("drop", "warn"):
            raise ValueError(
                f"{self.name}: the action must be drop or warn, not {self.action!r}"
            )

    @property
    def passes(self) -> Column:
        return expr(f"({self.condition}) IS TRUE")


def is_accepted(rules: Sequence[Expectation]) -> Column:
    """Return a predicate that is true when a row passes every `drop` rule."""
    return all_of(rule.passes for rule in rules if rule.action == "drop")


def failed_rules(rules: Sequence[Expectation], action: str) -> Column:
    """Return the comma-separated names of a row's failed rules with the given `action`."""
    names = (when(~rule.passes, rule.name) for rule in rules if rule.action == action)
    return concat_ws(",", *names)


def expect_or_drop(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Return the rows that pass every `drop` rule."""
    return df.filter(is_accepted(rules))


def expect_warn(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Add a `warnings` column listing the `warn` rules that each row fails."""
    return df.withColumn("warnings", failed_rules(rules, "warn"))


def observe_rules(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Report `<rule>.passed` and `<rule>.failed` metrics per micro-batch, without an extra scan."""
    metrics = [count_if(rule.passes).alias(f"{rule.name}.passed") for rule in rules]
    metrics += [count_if(~rule.passes).alias(f"{rule.name}.failed") for rule in rules]
    return df.observe("expectations", *metrics)


def rule_counts(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Return one row per rule with its passed and failed row counts."""
    per_rule = [
        struct(
            lit(rule.name).alias("rule"),
            lit(rule.action).alias("action"),
            count_if(rule.passes).alias("passed"),
            count_if(~rule.passes).alias("failed"),
        )
        for rule in rules
    ]
    return df.agg(array(*per_rule).alias("rules")).select(inline("rules"))
