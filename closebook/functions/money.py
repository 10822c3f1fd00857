"""Exact decimal aggregations for monetary amounts. Null amounts and empty sums count as zero."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

from closebook.functions.columns import to_column

TOTAL_TYPE = "decimal(22,2)"


def to_money(amount: Column | str) -> Column:
    """Cast an amount to the decimal type used for reported totals, replacing null with zero."""
    return coalesce(to_column(amount).cast(TOTAL_TYPE), lit(0).cast(TOTAL_TYPE))


def total(amount: Column | str = "amount", where: Column | None = None) -> Column:
    """Sum the amounts in a group, optionally filtered by ``where``."""
    return to_money(F.sum(amount if where is None else when(where, to_column(amount))))


def sum_over_window(amount: Column | str, window: WindowSpec) -> Column:
    """Sum the amounts in a window frame."""
    return to_money(F.sum(amount).over(window))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two amounts as doubles, returning null if the denominator is null or zero."""
    return try_divide(
        to_column(numerator).cast("double"), to_column(denominator).cast("double")
    )
