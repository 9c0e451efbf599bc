"""Typed ingest of the raw hospital exports into clean, de-duplicated tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.time import month_start
from wardlake.schema import SCHEMAS, TABLE_NAMES
from wardlake.sources.tables import read_table


def evolve_schema(df: DataFrame, name: str) -> DataFrame:
    """Bring rows written by an older layout up to the declared schema.

    Columns added later (an encounter's unit, a line's start time, a procedure's
    stored mean, a shift's version) are added as typed NULLs when absent, other
    columns are cast to their declared types, and a missing or NULL shift version
    becomes 1. Applying it to rows already in the current layout changes nothing.
    """
    schema = SCHEMAS[name]
    present = set(df.columns)
    cols = [(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields]
    df = df.select(*cols)
    if name == "duty_shift":
        df = df.withColumn("version", F.coalesce(F.col("version"), F.lit(1)))
    return df


def typed_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """The declared-schema scan with legacy defaults applied (a NULL shift version means 1)."""
    return evolve_schema(read_table(spark, source, name), name)


def write_clean_table(df: DataFrame, name: str, target: str) -> None:
    """Write one table once per distinct row; encounters are partitioned by calendar month.

    Encounters are gathered by month before writing, and months too large for one task are split, so a
    month has a few files however many tasks read the table.
    """
    clean = df.distinct()
    writer = clean.write.mode("overwrite")
    if name == "encounter":
        months = clean.withColumn("month", month_start(F.col("occurred_at"))).hint("rebalance", "month")
        writer = months.write.mode("overwrite").partitionBy("month")
    writer.parquet(f"{target}/{name}")


def ingest_tables(spark: SparkSession, source: str, target: str,
                  names: list[str] | None = None) -> DataFrame:
    """Ingest every table; returns (table_name, rows_read, rows_written, max_id) per table.

    Reruns overwrite the same folders, so the written tables and the report do not
    change when the input does not.
    """
    names = names or TABLE_NAMES
    stats = []
    for name in names:
        raw = typed_table(spark, source, name)
        write_clean_table(raw, name, target)
        key = SCHEMAS[name].fieldNames()[0]
        written = spark.read.parquet(f"{target}/{name}")
        read_count = raw.agg(F.count("*").alias("rows_read"))
        written_stats = written.agg(F.count("*").alias("rows_written"), F.max(key).cast("long").alias("max_id"))
        stats.append(read_count.crossJoin(written_stats).select(
            F.lit(name).alias("table_name"), "rows_read", "rows_written", "max_id"))
    return reduce(lambda a, b: a.unionByName(b), stats)
