"""Full and incremental extracts from the source systems."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    unix_micros,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from closebook.functions.clock import timestamp_ntz_lit
from closebook.functions.columns import quote_name
from closebook.operators.runs import union_all
from closebook.session import create_local_df, map_concurrently
from closebook.sources.catalog import Catalog
from closebook.sources.database import Database
from closebook.sources.loads import Load
from closebook.sources.tables import load_table
from closebook.storage.files import escape_folder_name
from closebook.storage.published import CatalogTable
from closebook.storage.scratch import output_folder
from closebook.storage.tables import Table, save_table, to_parquet_compatible

_CONTROL_TYPE = "decimal(38,2)"
_CONTROL_TOTALS_SCHEMA = f"""table_name string, column_name string, column_no int, row_count bigint,
    null_count bigint, control_total {_CONTROL_TYPE}"""


def table_scan(source: Catalog | Database, table: str) -> DataFrame:
    """Read a ``<schema>.<table>`` in full. Raise an error if the name is unqualified or unknown."""
    if "." not in table:
        raise ValueError(f"{table!r} does not name its schema")
    return source.table(table)


def _control_value(column: Column, kind: DataType) -> Column:
    """Convert a column to the numeric value that is summed for its control total."""
    match kind:
        case DecimalType():
            return column
        case NumericType() | BooleanType():
            numeric_value = column
        case TimestampType():
            numeric_value = unix_micros(column)
        case TimestampNTZType() | DateType():
            since_epoch = column.cast("timestamp_ntz") - timestamp_ntz_lit(
                date(1970, 1, 1)
            )
            numeric_value = since_epoch.cast("decimal(20,6)") * 1_000_000
        case BinaryType():
            numeric_value = length(column)
        case _:
            numeric_value = length(column.cast("string"))
    return numeric_value.try_cast(_CONTROL_TYPE)


def control_totals(df: DataFrame, table: str) -> DataFrame:
    """Compute each column's position, row count, null count and exact sum in a single scan.

    Numbers are summed by value, true as 1, dates and timestamps as epoch microseconds, and strings
    by length.
    """
    column_stats = (
        struct(
            lit(table.lower()).alias("table_name"),
            lit(field.name.lower()).alias("column_name"),
            lit(position).alias("column_no"),
            count("*").alias("row_count"),
            count_if((column := col(quote_name(field.name))).isNull()).alias(
                "null_count"
            ),
            coalesce(F.sum(_control_value(column, field.dataType)), lit(0))
            .cast(_CONTROL_TYPE)
            .alias("control_total"),
        )
        for position, field in enumerate(df.schema, 1)
    )
    return df.agg(array(*column_stats).alias("figures")).select(inline("figures"))


def snapshot_schema(
    source: Catalog | Database,
    schema: str,
    out_dir: str,
    catalog_schema: str | None = None,
) -> DataFrame:
    """Snapshot every table in a schema to ``snapshots`` and return the snapshots' control totals.

    Data is not filtered or cleaned, and the source is never modified. A rerun overwrites each
    snapshot that has changed. If ``catalog_schema`` is set, the snapshots are registered there as
    ``<schema>_<table>``.
    """
    if isinstance(source, Catalog) and (catalog_schema or "").lower() == schema.lower():
        raise ValueError(
            f"the copies cannot be published in their own source, {schema}"
        )
    snapshot_dir = f"{out_dir}/snapshots/schema={escape_folder_name(schema.lower())}"

    def snapshot_table(item: tuple[str, str]) -> DataFrame:
        name, qualified_name = item
        source_df = table_scan(source, qualified_name)
        snapshot = Table(
            source.spark, f"{snapshot_dir}/table={escape_folder_name(name)}"
        )
        snapshot.overwrite(to_parquet_compatible(source_df))
        if catalog_schema:
            CatalogTable(source.spark, catalog_schema, f"{schema}_{name}").follow(
                snapshot.register
            )
        return control_totals(snapshot.read().toDF(*source_df.columns), name)

    table_totals = map_concurrently(
        source.spark, snapshot_table, source.tables(schema).items(), width=4
    )
    all_totals = union_all(
        create_local_df(source.spark, [], _CONTROL_TOTALS_SCHEMA), *table_totals
    )
    return save_table(all_totals, f"{snapshot_dir}/control_totals")


def extract_new_rows(
    source: DataFrame, target: Table, cutoff: datetime | None = None
) -> None:
    """Append source rows loaded between the target's watermark and ``cutoff`` (exclusive).

    Without a cutoff, all new rows loaded so far are extracted. The rows and the new watermark are
    committed atomically, so an interrupted extract is safe to retry. Existing target rows are never
    read. Each row is tagged with its ``extract_no``.
    """
    if load := Load.next_for(target, source, cutoff):
        new_rows = (
            load.new(source).distinct().withColumn("extract_no", lit(load.number))
        )
        target.append(new_rows, **load.marks)


def extract_payments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the payments loaded since the last extract to ``payments_copy``."""
    target = Table(spark, f"{output_folder(spark, out_dir)}/payments_copy")
    extract_new_rows(load_table(spark, data_dir, "payments"), target)
    return target.read()
