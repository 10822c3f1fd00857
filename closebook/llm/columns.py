"""Helpers for reading operator input columns and passing all other columns through."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8, struct

from closebook.functions.columns import quote_name


def to_valid_utf8(name: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(col(name).cast("string"))


def pack_columns(names: list[str]) -> Column:
    """Pack columns into a struct to avoid name collisions with an operator's temporary columns."""
    fields = (
        col(quote_name(name)).alias(f"c{index}") for index, name in enumerate(names)
    )
    return struct(*fields)


def unpack_columns(struct_col: str, names: list[str]) -> dict[str, Column]:
    """Return the fields of a struct built by ``pack_columns``, keyed by original column name."""
    return {name: col(struct_col)[f"c{index}"] for index, name in enumerate(names)}


def select_with_added(
    df: DataFrame, columns: dict[str, Column], added: list[str]
) -> DataFrame:
    """Select ``columns`` followed by those named in ``added``, which replace any of the same name."""
    passthrough_cols = (
        value.alias(name)
        for name, value in columns.items()
        if name.lower() not in added
    )
    return df.select(*passthrough_cols, *added)
