"""Null-handling column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def not_null(*col_names: str) -> Column:
    """Return a predicate that is true when all the given columns are non-null.

    Unlike ``dropna``, it is pushed down to the Parquet scan.
    """
    return F.expr(" AND ".join(f"`{col_name}` IS NOT NULL" for col_name in col_names))


def nulls_last(col_name: str) -> list[Column | str]:
    """Return sort keys that order the column ascending with nulls last."""
    return [F.isnull(col_name), col_name]
