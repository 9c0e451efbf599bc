"""JSON-lines export of encounter rows in the hospital application's display formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.schema import ENCOUNTER_COLUMNS

#: Display format of timestamps in exported records (wall clock, minutes).
DISPLAY_TS_FORMAT = "dd/MM/yyyy HH:mm"


def encounter_records(encounters: DataFrame) -> DataFrame:
    """(encounter_id, record): one JSON object per encounter, NULL fields kept."""
    record = F.to_json(F.struct(*[F.col(c) for c in ENCOUNTER_COLUMNS]),
                       {"ignoreNullFields": "false", "timestampNTZFormat": DISPLAY_TS_FORMAT})
    return encounters.select("encounter_id", record.alias("record"))


def write_json_lines(records: DataFrame, target: str) -> None:
    """Write the record texts as JSON-lines files under ``target``."""
    records.select(F.col("record").alias("value")).write.mode("errorifexists").text(target)


def read_json_lines(spark: SparkSession, target: str) -> DataFrame:
    """Read written records back as (encounter_id, record)."""
    return spark.read.text(target).select(
        F.get_json_object("value", "$.encounter_id").cast("long").alias("encounter_id"),
        F.col("value").alias("record"))
