"""Readers for the ERP extracts.

Parquet extracts are read with their declared schema so that column
pruning and predicate pushdown reach the scan.  Database tables are read
through Spark's JDBC source with a partition column so a large table is
fetched by many tasks at once, then cast to the same declared schema.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.sources.schemas import EXTRACTS, OPTIONAL_COLUMNS


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df``'s columns to ``schema``, matching names case-insensitively.

    A missing column is an error, except an optional one, which becomes null.
    """
    by_lower = {c.lower(): F.col(f"`{c}`") for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower and f.name not in OPTIONAL_COLUMNS]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return df.select(*[by_lower.get(f.name.lower(), F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_extract(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the parquet extract ``name`` under ``base_dir`` with its declared schema.

    ``base_dir/name.parquet`` may be a single file or a folder of parts.
    """
    schema = EXTRACTS[name]
    path = os.path.join(base_dir, f"{name}.parquet")
    return spark.read.schema(schema).parquet(path)


def scan_table(spark: SparkSession, source: str, schema: T.StructType, **jdbc) -> DataFrame:
    """Read a table from a parquet path or, for a ``jdbc:`` URL, a database table, with ``schema``.

    For a database, ``jdbc`` takes ``table`` plus the options of
    ``read_jdbc_table`` (partition column, bounds, partitions, properties).
    """
    if source.startswith("jdbc:"):
        table = jdbc.pop("table")
        return read_jdbc_table(spark, source, table, schema, **jdbc)
    return conform(spark.read.parquet(source), schema)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    schema: T.StructType,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a database table over JDBC and conform it to ``schema``.

    With ``partition_column`` and bounds, Spark issues ``num_partitions``
    range queries in parallel; filters and the column list of later
    operators are pushed into each query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    return conform(reader.load(), schema)


def bound_query(spark: SparkSession, sql: str, params: Mapping | None = None, **frames: DataFrame) -> DataFrame:
    """Run SQL with named parameters (``:name``) over DataFrames referenced as ``{name}``."""
    return spark.sql(sql, args=dict(params or {}), **frames)


class Extracts:
    """Lazy access to the extracts of one folder, each read with its declared schema."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in EXTRACTS:
            return read_extract(self.spark, self.base_dir, name)
        raise AttributeError(name)
