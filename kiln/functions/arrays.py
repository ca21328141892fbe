"""Array arithmetic for scores, probabilities and vectors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` names it.

    Spark evaluates an array expression again wherever an element function
    names it; as the one element of another array it is a variable there.
    """
    return F.transform(F.array(value), use)[0]


def spread(value: Column, like: Column) -> Column:
    """``value`` repeated once per element of ``like``.

    Spark evaluates an expression inside an element function once per
    element; passing a per-row value in as a second array with ``zip_with``
    evaluates it once per row instead.
    """
    return F.array_repeat(value, F.size(like))


def softmax(scores: Column | str) -> Column:
    """exp(x - max) / sum(exp(x - max)) element-wise; stable for large scores."""
    a = _c(scores)
    shifted = F.zip_with(a, spread(F.array_max(a), a), lambda x, m: F.exp(x - m))
    total = F.aggregate(shifted, F.lit(0.0), lambda acc, x: acc + x)
    return F.zip_with(shifted, spread(total, shifted), lambda e, t: e / t)


def argmax(scores: Column | str) -> Column:
    """0-based position of the largest element; the first one wins a tie."""
    a = _c(scores)
    return (F.array_position(a, F.array_max(a)) - 1).cast("int")


def logsumexp(scores: Column | str) -> Column:
    """ln(sum(exp(x))) computed around the maximum."""
    a = _c(scores)
    m = F.array_max(a)
    shifted = F.zip_with(a, spread(m, a), lambda x, mm: F.exp(x - mm))
    return m + F.log(F.aggregate(shifted, F.lit(0.0), lambda acc, x: acc + x))


def distance_scores(center: Column, k: int) -> Column:
    """Array of ``k`` scores -|center - j| for j = 0..k-1, ``center`` evaluated once."""
    return F.transform(F.array_repeat(center, k), lambda c, j: -F.abs(c - j))


def one_hot(index: Column | str, k: int) -> Column:
    """Array of ``k`` ints: 1 at ``index``, 0 elsewhere (all 0 when out of range)."""
    i = _c(index)
    return F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda j: F.when(j == i, 1).otherwise(0))
