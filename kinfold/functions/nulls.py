"""Null checks across multiple columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(columns: Iterable[str]) -> Column:
    """Return whether all the given columns are non-null."""
    return reduce(operator.and_, (F.isnotnull(name) for name in columns))


def null_count(columns: Iterable[str]) -> Column:
    """Count the nulls among the given columns in each row."""
    return reduce(operator.add, (F.isnull(name).cast("int") for name in columns))
