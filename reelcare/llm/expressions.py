"""Array expressions whose cost stays close to linear, however long a document is."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, even where the body uses it for every element of an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running sums or maxima of an array of non-negative numbers, in logarithmically many passes."""

    def widen(partial: Column, step: Column) -> Column:
        reach = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            partial,
            lambda value, i: combine(
                value, F.coalesce(F.get(partial, i - reach), F.lit(0))
            ),
        )

    def scan(start: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.length(F.bin(F.size(start))) - 1), start, widen
        )

    return let(values.cast("array<int>"), scan)


def bisect(
    low: Column, high: Column, holds: Callable[[Column], Column], steps: int
) -> Column:
    """The least integer from ``low`` on for which a monotone condition holds, taking it to hold at ``high``.

    ``steps`` must be at least the number of bits of ``high - low``.
    """

    def bounds(lower: Column, upper: Column) -> Column:
        return F.struct(
            lower.cast("bigint").alias("low"), upper.cast("bigint").alias("high")
        )

    def halve(span: Column, _: Column) -> Column:
        middle = span["low"] + F.shiftright(span["high"] - span["low"], 1)
        halved = F.when(holds(middle), bounds(span["low"], middle)).otherwise(
            bounds(middle + 1, span["high"])
        )
        return F.when(span["low"] < span["high"], halved).otherwise(span)

    return F.aggregate(F.array_repeat(F.lit(0), steps), bounds(low, high), halve)["low"]
