"""Column expressions for null handling."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this pushes down to the Parquet scan."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null if there are no non-null values."""
    return coalesce(F.sum(column), lit(0))
