"""Declared schemas of the migration's tables and readers for a folder of Parquet tables.

A table ``name`` in folder ``root`` is the Parquet file or directory ``root/name.parquet``.
Sources are read with their declared schema, never an inferred one, so a source
whose files drift from the catalog is caught before any row moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schema of the orders source table, in catalog order.
SRC_ORDERS_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("quantity", T.DecimalType(5, 0)),
    T.StructField("total_amount", T.DecimalType(12, 2)),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("high_precision_value", T.DecimalType(38, 18)),
    T.StructField("status", T.StringType()),
    T.StructField("ship_ts", T.TimestampType()),
    T.StructField("payload", T.BinaryType()),
    T.StructField("notes", T.StringType()),
    T.StructField("row_scn", T.LongType()),
    T.StructField("last_modified", T.TimestampNTZType()),
])

# Declared schema of the customers source table.
SRC_CUSTOMERS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("credit_limit", T.DecimalType(12, 2)),
    T.StructField("created_date", T.TimestampNTZType()),
])

DECLARED_SCHEMAS = {"src_orders": SRC_ORDERS_SCHEMA, "src_customers": SRC_CUSTOMERS_SCHEMA}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of folder ``root``; sources use their declared schema.

    How many tasks a scan gets is left to the session (``spark.sql.files.maxPartitionBytes``).
    """
    path = table_path(root, name)
    schema = DECLARED_SCHEMAS.get(name)
    return spark.read.parquet(path) if schema is None else read_declared(spark, path, schema)


def read_declared(spark: SparkSession, path: str, schema: T.StructType,
                  required: list[str] | None = None) -> DataFrame:
    """Read Parquet at ``path`` with a declared schema.

    Fails when a required column (all declared columns by default) is absent from the
    files, instead of silently reading it as NULL. Only file footers are read for the check.
    """
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    missing = [c for c in (required or schema.fieldNames()) if c not in stored]
    if missing:
        raise ValueError(f"{path}: declared columns missing from the files: {missing}")
    return spark.read.schema(schema).parquet(path)
