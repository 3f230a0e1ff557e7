"""Binary search on sorted arrays, and single-element array wrappers that avoid re-evaluation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it repeatedly."""
    return F.transform(F.array(value), body)[0]


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` so the optimizer does not inline it into downstream filters.

    Inlining would re-evaluate an expensive expression, such as a parse, at every reference.
    """
    return F.explode(F.array(value))


def count_below(
    array: Column, max_size: int, value: Column, inclusive: bool = False
) -> Column:
    """Count the elements below ``value`` in a sorted array by binary search; return 0 for null."""
    steps = F.lit([1 << bit for bit in reversed(range(max_size.bit_length()))])

    def binary_search(target: Column) -> Column:
        def advance(count: Column, step: Column) -> Column:
            element = F.try_element_at(array, count + step)
            should_advance = element <= target if inclusive else element < target
            return F.when(should_advance, count + step).otherwise(count)

        return F.aggregate(steps, F.lit(0), advance)

    return let(value, binary_search)
