"""Typed scans of the hospital tables and the cleaned views most reports start from.

Every table is read with its declared schema (no inference), so a Parquet file with
an extra or missing column still yields the declared columns. Exact repeated rows in
the fact tables are removed by key: rows that agree on the key are copies, so a
keyed ``dropDuplicates`` is exact and shuffles only once on that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.schema import SCHEMAS


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source, name))


def read_jdbc_table(spark: SparkSession, url: str, name: str, source_table: str | None = None,
                    properties: dict[str, str] | None = None, partitions: int = 64) -> DataFrame:
    """Read one table from a relational database, split into ranges of its key.

    The key's bounds come from one small aggregate query; rows outside them are
    still read (the first and last ranges are open), so the split only balances the
    work. Timestamps without time zone stay wall-clock values. Columns are then
    brought to the declared schema.
    """
    from wardlake.sources.ingest import evolve_schema

    key = SCHEMAS[name].fieldNames()[0]
    table = source_table or name
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                              properties=props).first())
    if bounds is None or bounds["lo"] is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        df = spark.read.jdbc(url, table, column=key, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
                             numPartitions=partitions, properties=props)
    return evolve_schema(df, name)


#: Rows of a fact table that one task holds while it compares keys, on average.
TASK_ROWS = 1_000_000


def spread(df: DataFrame, key: str, rows: int) -> DataFrame:
    """``df`` partitioned by ``key``, with about ``TASK_ROWS`` rows to a task however many of its ``rows`` there are.

    Adaptive execution merges partitions by their compressed size. Ids compress so well that a task would get
    many millions of them, and its memory would grow with the table; a given number of partitions stays.
    """
    if rows <= TASK_ROWS:
        return df.repartition(key)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(usual, -(-rows // TASK_ROWS)), key)


class HospitalTables:
    """Lazy bundle of the hospital tables found under one folder.

    Attributes are plain DataFrames; nothing is read until an action runs, and
    Catalyst prunes each scan to the columns a report uses.
    """

    def __init__(self, spark: SparkSession, source: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.source = source
        self.frames = dict(frames or {})

    @classmethod
    def of(cls, spark: SparkSession, frames: dict[str, DataFrame],
           source: str | None = None) -> "HospitalTables":
        """A bundle whose named tables are given frames (others read from ``source``)."""
        return cls(spark, source, frames)

    def replace(self, **frames: DataFrame) -> "HospitalTables":
        """A copy of the bundle with some tables replaced, e.g. after a bulk change."""
        return HospitalTables(self.spark, self.source, {**self.frames, **frames})

    def table(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        if self.source is None:
            raise KeyError(f"table {name} is neither given nor readable")
        return read_table(self.spark, self.source, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    # Cleaned views ---------------------------------------------------------

    def encounters(self, *columns: str) -> DataFrame:
        """One row per encounter_id (exact copies collapse), optionally pruned first.

        The key is never NULL; stating it here keeps every branch of a plan that
        joins on it identical, so Spark can reuse one de-duplicating shuffle.
        """
        df = self.table("encounter").where(F.col("encounter_id").isNotNull())
        if columns:
            df = df.select("encounter_id", *[c for c in columns if c != "encounter_id"])
        return spread(df, "encounter_id", self.table("encounter").count()).dropDuplicates(["encounter_id"])

    def lines(self, *columns: str) -> DataFrame:
        """One row per (encounter_id, procedure_id) procedure line.

        Lines are hash-partitioned on encounter_id before de-duplication: that
        clustering also satisfies the pair key, and it is the same partitioning as
        :meth:`encounters`, so the usual line-to-encounter join needs no further shuffle.
        """
        df = self.table("performed").where(F.col("encounter_id").isNotNull())
        keys = ["encounter_id", "procedure_id"]
        if columns:
            df = df.select(*keys, *[c for c in columns if c not in keys])
        return spread(df, "encounter_id", self.table("performed").count()).dropDuplicates(keys)

    def residents(self) -> DataFrame:
        """Professionals holding a residency year: (resident_id, residency_year)."""
        return (self.table("professional").filter(F.col("residency_year").isNotNull())
                .select(F.col("person_id").alias("resident_id"), "residency_year"))

    def preceptors(self) -> DataFrame:
        """Professionals holding a degree: (preceptor_id, degree)."""
        return (self.table("professional").filter(F.col("degree").isNotNull())
                .select(F.col("person_id").alias("preceptor_id"), "degree"))

    def names(self, id_name: str, name_col: str = "name") -> DataFrame:
        """person_id and name, renamed for joining as one role."""
        return self.table("person").select(F.col("person_id").alias(id_name),
                                           F.col("name").alias(name_col))

    @property
    def units(self) -> DataFrame:
        return self.table("care_unit")

    @property
    def procedures(self) -> DataFrame:
        return self.table("med_procedure")
