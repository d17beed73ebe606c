"""Reading the four dated snapshot tables with their declared all-text schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekdelta.catalog import TABLE_COLUMNS, TABLES


def declared_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in TABLE_COLUMNS[table]])


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_snapshots(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one dated table with its declared columns, all text.

    A declared column missing from the files fails the read; extra columns
    are ignored. Only the file footers are consulted for the check, and the
    scan then reads the declared columns alone.
    """
    schema = declared_schema(table)
    present = set(spark.read.format(fmt).load(path).schema.fieldNames())
    missing = [c for c in schema.fieldNames() if c not in present]
    if missing:
        raise ValueError(f"{table} at {path} lacks declared columns: {', '.join(missing)}")
    return spark.read.schema(schema).format(fmt).load(path)


def read_all(spark: SparkSession, root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The spine and the three feeds under ``root`` (``<root>/<table>.parquet``)."""
    return {t: read_snapshots(spark, table_path(root, t), t, fmt) for t in TABLES}


def scan_snapshots(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct keys and distinct dates per table, one aggregate pass each."""
    parts = []
    for name in TABLES:
        df = tables[name]
        parts.append(df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("target_date", "code").alias("keys"),
            F.count_distinct("target_date").alias("dates"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
