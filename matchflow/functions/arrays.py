"""Linear-time array helpers built on Spark's higher-order functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, no matter how often ``body`` references it.

    Without this, an array indexed inside a lambda is recomputed for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the indices in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def slice_range(items: Column, start: Column, end: Column) -> Column:
    """Return ``items[start:end]``; ``end`` must be greater than ``start``.

    Avoids Spark's ``slice``, which copies the whole array when used inside a lambda.
    """
    return F.transform(F.sequence(start, end - 1), lambda i: items[i])


def split_before(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Split an array into subarrays, starting a new one at each item that matches ``predicate``."""

    def split_array(array: Column) -> Column:
        count = F.size(array)
        return let(
            F.filter(index_range(count), lambda i: (i == 0) | predicate(array[i])),
            lambda starts: F.transform(
                starts,
                lambda start, i: slice_range(
                    array, start, F.coalesce(F.get(starts, i + 1), count)
                ),
            ),
        )

    return let(items, split_array)
