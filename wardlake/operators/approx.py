"""Approximate dashboard aggregates from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.time import month_start

#: Base-2 logarithm of the sketch's size: exact up to some thousand patients, within about 1% beyond.
SKETCH_BITS = 13


def distinct_patients_by_month_unit(encounters: DataFrame) -> DataFrame:
    """(month, unit_id, encounters, patients_estimate) over one row per encounter.

    One theta sketch per group, filled on the map side, so a hot unit costs no more than any other.
    """
    return (encounters.groupBy(month_start(F.col("occurred_at")).alias("month"), "unit_id")
            .agg(F.count("*").alias("encounters"), F.theta_sketch_agg("patient_id", SKETCH_BITS).alias("sketch"))
            .select("month", "unit_id", "encounters", F.theta_sketch_estimate("sketch").cast("double").alias("patients_estimate")))


#: Rank accuracy of the quantile sketch: error at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000


def duration_quantiles_by_unit(encounters: DataFrame) -> DataFrame:
    """(unit_id, n, p50, p90) of duration over one row per encounter, NULL unit its own group."""
    timed = encounters.where(F.col("duration_minutes").isNotNull())
    q = F.percentile_approx("duration_minutes", [0.5, 0.9], QUANTILE_ACCURACY)
    per = timed.groupBy("unit_id").agg(F.count("*").alias("n"), q.alias("q"))
    units = encounters.select("unit_id").distinct()
    joined = units.join(per, units["unit_id"].eqNullSafe(per["unit_id"]), "left").select(
        units["unit_id"], F.coalesce(per["n"], F.lit(0)).alias("n"), per["q"])
    return joined.select("unit_id", "n", F.col("q")[0].cast("double").alias("p50"),
                         F.col("q")[1].cast("double").alias("p90"))
