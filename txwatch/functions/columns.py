"""General-purpose column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr, lit


def evaluate_once(column: Column | str) -> Column:
    """Evaluate a column exactly once per row, however often it is referenced downstream.

    Spark inlines an expression into every filter that it pushes below a projection, but never
    through a generator. Use this as a top-level `select` or `withColumn` expression.
    """
    return explode(array(column))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; return true if there are none."""
    return reduce(and_, conditions, lit(True))


def null_safe_join_condition(
    left_alias: str, right_alias: str, keys: Iterable[str]
) -> Column:
    """Build a null-safe equality condition on the join keys of two aliased DataFrames."""
    return all_of(expr(f"{left_alias}.{key} <=> {right_alias}.{key}") for key in keys)
