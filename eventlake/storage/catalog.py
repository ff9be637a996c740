"""Expose table statistics to Spark's optimizer through the session catalog."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from eventlake.storage.store import Partition

# ANALYZE TABLE does not support other column types, such as arrays.
_ANALYZABLE_TYPES = (
    NumericType,
    BooleanType,
    StringType,
    BinaryType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def register_table(
    spark: SparkSession,
    table_name: str,
    base_path: str,
    schema: StructType,
    partitions: Mapping[str, Partition],
) -> None:
    """Register an external Parquet table with only the given partitions under ``base_path``."""
    partition_keys = [*next(iter(partitions.values()))]
    columns = [
        schema.toDDL(),
        *(f"`{key}` string" for key in partition_keys if key not in schema.names),
    ]
    spark.sql(
        f"CREATE TABLE {table_name} ({', '.join(columns)}) USING parquet"
        f" PARTITIONED BY ({', '.join(f'`{key}`' for key in partition_keys)}) LOCATION {_quote_sql_string(base_path)}"
    )
    partition_specs = (
        ", ".join(
            f"`{key}` = {_quote_sql_string(value)}" for key, value in partition.items()
        )
        for partition in partitions.values()
    )
    try:
        spark.sql(
            f"ALTER TABLE {table_name} ADD {' '.join(f'PARTITION ({spec})' for spec in partition_specs)}"
        )
    except BaseException:
        # Without its partitions the table would read as empty. Dropping it deletes no files.
        spark.sql(f"DROP TABLE {table_name}")
        raise


def compute_statistics(spark: SparkSession, table_name: str) -> None:
    """Scan a registered table to compute its size, row count and column statistics."""
    schema = spark.table(table_name).schema
    analyzable_columns = [
        field.name for field in schema if isinstance(field.dataType, _ANALYZABLE_TYPES)
    ]
    columns_sql = ", ".join(
        f"`{column.replace('`', '``')}`" for column in analyzable_columns
    )
    columns_clause = f" FOR COLUMNS {columns_sql}" if columns_sql else ""
    spark.sql(f"ANALYZE TABLE {table_name} COMPUTE STATISTICS{columns_clause}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
