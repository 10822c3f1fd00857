"""Read-only access to source tables in the Spark catalog by schema-qualified name."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from closebook.functions.columns import quote_name


@dataclass(frozen=True)
class Catalog:
    """A source backed by the session catalog. ``table`` and ``tables`` mirror ``Database``."""

    spark: SparkSession

    def table(self, name: str) -> DataFrame:
        """Read a full table. Raises if the schema or table does not exist."""
        return self.spark.table(name)

    def tables(self, schema: str) -> dict[str, str]:
        """Map each table in a schema to its qualified name. Raises if the schema does not exist."""
        tables_df = self.spark.sql("SHOW TABLES IN IDENTIFIER(?)", [schema]).filter(
            "NOT isTemporary"
        )
        return {
            row.tableName: f"{schema}.{quote_name(row.tableName)}"
            for row in tables_df.collect()
        }
