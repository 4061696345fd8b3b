"""Column expressions for explicit null handling."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, coalesce, col, lit, struct, when


def all_not_null(columns: Iterable[str]) -> Column:
    """Return whether all ``columns`` are non-null. Unlike ``dropna``, pushes down to Parquet."""
    return reduce(operator.and_, (col(name).isNotNull() for name in columns), lit(True))


def null_column_names(columns: Iterable[str]) -> Column:
    """Return an array with the names of the ``columns`` that are null."""
    return array_compact(array(*(when(col(name).isNull(), name) for name in columns)))


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def nulls_last_sort_key(columns: Iterable[str]) -> Column:
    """Build a struct that sorts by ``columns`` in order, with nulls last."""
    fields = []
    for name in columns:
        fields += [col(name).isNull().alias(f"{name}_is_null"), col(name)]
    return struct(*fields)
