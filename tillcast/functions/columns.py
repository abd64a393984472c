"""Column references and null checks that are safe for arbitrary names from input files."""

from collections.abc import Iterable
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def all_null(columns: Iterable[str]) -> Column:
    """Return whether all of the columns are null."""
    return reduce(and_, (named(name).isNull() for name in columns), lit(True))


def any_null(columns: Iterable[str]) -> Column:
    """Return whether any of the columns is null."""
    return reduce(or_, (named(name).isNull() for name in columns), lit(False))


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this pushes down to Parquet."""
    return ~any_null(columns)


def count_null_fields(columns: Iterable[str]) -> Column:
    """Count the nulls in each row across the given columns."""
    return reduce(add, (named(name).isNull().cast("int") for name in columns), lit(0))
