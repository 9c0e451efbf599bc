"""Jobs over change data, stored means, data quality, sketches and table loading."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.time import month_start
from wardlake.operators import approx, audit, procedures, quality
from wardlake.operators import reports as r
from wardlake.session import fresh_dir, stable_dir
from wardlake.sources import export, ingest, seed, validated
from wardlake.sources.tables import HospitalTables

#: Date the integrity checks treat as today.
CHECK_AS_OF = dt.date(2027, 1, 9)

REPORT_COLUMNS = ["month", "month_label", "unit_id", "unit", "encounters", "avg_minutes", "min_minutes",
                  "max_minutes", "top_procedures"]


def _t(spark: SparkSession, source: str) -> HospitalTables:
    return HospitalTables(spark, source)


# --------------------------------------------------------------------------- stored means

def backfill_procedure_avg(spark: SparkSession, source: str) -> DataFrame:
    """Recompute every performed procedure's stored mean and write the new catalogue."""
    t = _t(spark, source)
    updated = procedures.backfill_means(t.procedures, t.lines("actual_minutes"))
    target = fresh_dir(spark, "med_procedure")
    updated.write.parquet(target)
    return spark.read.parquet(target)


def refresh_procedure_avg(spark: SparkSession, source: str) -> DataFrame:
    """Refresh the stored mean of procedures with a newly inserted (still unbilled) line."""
    t = _t(spark, source)
    lines = t.lines("actual_minutes", "billed")
    inserted = lines.where(F.col("billed") == F.lit(False))
    return procedures.refresh_means(t.procedures, lines, inserted)


def procedure_time_variance(spark: SparkSession, source: str) -> DataFrame:
    """Recomputed mean versus expected minutes per procedure."""
    t = _t(spark, source)
    return procedures.time_variance(procedures.backfill_means(t.procedures, t.lines("actual_minutes")))


# --------------------------------------------------------------------------- sketches

def approx_distinct_patients(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return approx.distinct_patients_by_month_unit(t.encounters("occurred_at", "unit_id", "patient_id"))


def approx_duration_quantiles(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return approx.duration_quantiles_by_unit(t.encounters("unit_id", "duration_minutes"))


# --------------------------------------------------------------------------- quality

def duplicate_keys(spark: SparkSession, source: str) -> DataFrame:
    return quality.duplicate_keys(_t(spark, source))


def orphan_rows(spark: SparkSession, source: str) -> DataFrame:
    return quality.orphan_rows(_t(spark, source))


def shift_overlaps(spark: SparkSession, source: str) -> DataFrame:
    return quality.shift_overlaps(_t(spark, source).duty_shift)


def check_violations(spark: SparkSession, source: str) -> DataFrame:
    return quality.check_violations(_t(spark, source), CHECK_AS_OF)


def data_quality_scan(spark: SparkSession, source: str) -> DataFrame:
    """Write all findings, then return their counts per check, table and rule."""
    findings = quality.quality_findings(_t(spark, source), CHECK_AS_OF)
    target = fresh_dir(spark, "quality_findings")
    findings.write.partitionBy("check").parquet(target)
    return quality.findings_summary(spark.read.parquet(target))


# --------------------------------------------------------------------------- change data

def merge_encounter_changes(spark: SparkSession, source: str) -> DataFrame:
    """Apply the change feed to the encounter snapshot and write the current table."""
    t = _t(spark, source)
    merged = audit.merge_changes(t.encounter, t.encounter_change)
    target = fresh_dir(spark, "encounter")
    merged.write.parquet(target)
    return spark.read.parquet(target)


def encounter_history(spark: SparkSession, source: str) -> DataFrame:
    """Every version of every encounter with the time span in which it held."""
    t = _t(spark, source)
    return audit.encounter_versions(t.encounter, t.encounter_change)


def capture_audit(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return audit.audit_rows(t.encounter, t.encounter_change)


def audit_field_changes(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return audit.field_changes(audit.audit_rows(t.encounter, t.encounter_change))


def recent_audit(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return audit.latest_audit(audit.audit_rows(t.encounter, t.encounter_change), 200)


def refresh_monthly_report(spark: SparkSession, report_path: str, t: HospitalTables) -> None:
    """Rewrite only the month partitions of a written monthly report that the change feed touches.

    A month is touched when a change's new image or the image it replaces falls in
    it. Those months are recomputed from the merged encounters and their lines and
    overwritten partition by partition; all other partitions are left as written.
    """
    changes = audit.distinct_changes(t.encounter_change)
    new_months = changes.where(F.col("occurred_at").isNotNull()).select(month_start(F.col("occurred_at")).alias("month"))
    old_months = (t.encounter.select("encounter_id", "occurred_at")
                  .join(changes.select("encounter_id"), "encounter_id", "left_semi")
                  .select(month_start(F.col("occurred_at")).alias("month")))
    touched = new_months.unionByName(old_months).distinct()
    merged = audit.merge_changes(t.encounter, t.encounter_change)
    current = (merged.withColumn("month", month_start(F.col("occurred_at")))
               .join(F.broadcast(touched), "month", "left_semi").drop("month"))
    lines = t.lines().join(current.select("encounter_id"), "encounter_id", "left_semi")
    fresh = r.monthly_stats(current, lines, t.procedures, t.units)
    (fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(report_path))


def refresh_monthly_stats(spark: SparkSession, source: str) -> DataFrame:
    """Write the monthly report, apply the change feed, and refresh only the touched months."""
    t = _t(spark, source)
    target = fresh_dir(spark, "monthly_unit_stats")
    r.monthly_unit_stats(t).write.partitionBy("month").parquet(target)
    refresh_monthly_report(spark, target, t)
    _drop_emptied_months(spark, target, t)
    return spark.read.parquet(target).withColumn("month", F.col("month").cast("date")).select(*REPORT_COLUMNS)


def _drop_emptied_months(spark: SparkSession, report_path: str, t: HospitalTables) -> None:
    """Remove partitions, written by this run, of months whose encounters were all deleted."""
    merged_months = (audit.merge_changes(t.encounter, t.encounter_change)
                     .select(month_start(F.col("occurred_at")).alias("month")).distinct())
    written = spark.read.parquet(report_path).select(F.col("month").cast("date").alias("month")).distinct()
    emptied = [row.month for row in written.join(merged_months, "month", "left_anti").collect()]
    if not emptied:
        return
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for month in emptied:
        path = jvm.org.apache.hadoop.fs.Path(f"{report_path}/month={month.isoformat()}")
        path.getFileSystem(conf).delete(path, True)


# --------------------------------------------------------------------------- loading and export

def export_json(spark: SparkSession, source: str) -> DataFrame:
    """Write one JSON record per encounter and return the written records."""
    t = _t(spark, source)
    target = fresh_dir(spark, "encounter_json")
    export.write_json_lines(export.encounter_records(t.encounters()), target)
    return export.read_json_lines(spark, target)


def load_if_empty(spark: SparkSession, source: str) -> DataFrame:
    """Seed the stays of unit 48 (which has none) with the stays of unit 3."""
    adm = _t(spark, source).admission
    return seed.load_if_empty(adm.where(F.col("unit_id") == 48), adm.where(F.col("unit_id") == 3))


def ingest_hospital_tables(spark: SparkSession, source: str) -> DataFrame:
    """Typed, de-duplicated copies of the twelve tables, with counts and key high-water marks."""
    return ingest.ingest_tables(spark, source, stable_dir(spark, "ingest"))


def load_valid_tables(spark: SparkSession, source: str) -> DataFrame:
    """Write the tables that keep all constraints, and return the rows refused."""
    return validated.load_valid(spark, source, stable_dir(spark, "valid_tables"), CHECK_AS_OF)
