"""Helpers for referencing columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def to_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quote_name(name: str) -> str:
    """Backtick-quote a user-supplied column name so it is not parsed as an expression."""
    return "`" + name.replace("`", "``") + "`"
