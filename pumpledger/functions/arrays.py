"""Helpers for array column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, get, lit, transform, when


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside lambdas, Spark would recompute it per reference."""
    return transform(array(value), lambda x: func(x))[0]


def count_leading_matches(
    items: Column, size: int, predicate: Callable[[Column], Column]
) -> Column:
    """Count how many of ``size`` items satisfy ``predicate`` using binary search. Matching items must come first."""

    def advance(count: Column, step: Column) -> Column:
        return when(predicate(get(items, count + step - 1)), count + step).otherwise(
            count
        )

    return aggregate(
        lit([2**power for power in reversed(range(max(size.bit_length(), 1)))]),
        lit(0),
        advance,
    )
