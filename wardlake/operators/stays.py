"""Hospital stays as intervals: beds in use day by day, and returns within a month.

Both reports merge a patient's overlapping stays with a running maximum of the exits. A stay without an
exit counts as running only if it is its patient's latest; an older one is an exit that nobody entered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.functions.time import month_start
from wardlake.sources.tables import HospitalTables


def running_or_ended(admission: DataFrame) -> DataFrame:
    """Stays without the forgotten ones, clustered by patient."""
    latest = F.max(F.struct("admitted_at", "admission_id")).over(Window.partitionBy("patient_id"))
    return (admission.withColumn("_latest", latest.getField("admission_id"))
            .where(F.col("discharged_at").isNotNull() | (F.col("_latest") == F.col("admission_id"))).drop("_latest"))


def bed_occupancy(t: HospitalTables, last_day: dt.date) -> DataFrame:
    """Patients per unit at the end of every day up to ``last_day``, and the share of its beds, in percent.

    A patient's stays in a unit become runs of days that do not overlap. Each run counts one up on its first
    day and one down after its last, and running sums of these changes, one row per unit and day with a
    change, give the patients; no row per patient and day is made.
    """
    first = F.col("admitted_at").cast("date")
    # A stay holds a day if it lasts beyond the midnight that ends it.
    last = F.date_sub((F.col("discharged_at") - F.expr("interval 1 microsecond")).cast("date"), 1)
    days = (running_or_ended(t.admission)
            .select("patient_id", "unit_id", first.alias("first"), F.least(F.coalesce(last, F.lit(last_day)), F.lit(last_day)).alias("last"))
            .where("first <= last"))
    of_patient = Window.partitionBy("patient_id", "unit_id").orderBy("first", "last")
    before = F.max("last").over(of_patient.rowsBetween(Window.unboundedPreceding, -1))
    # What earlier stays already cover is cut off.
    runs = days.withColumn("first", F.greatest("first", F.date_add(before, 1))).where("first <= last")
    changes = runs.select("unit_id", F.inline(F.array(F.struct(F.col("first").alias("day"), F.lit(1).alias("change")),
                                                      F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).alias("change")))))
    changes = changes.groupBy("unit_id", "day").agg(F.sum("change").alias("change"))
    of_unit = Window.partitionBy("unit_id").orderBy("day")
    held = changes.select("unit_id", "day", F.sum("change").over(of_unit).alias("patients"), F.lead("day").over(of_unit).alias("until"))
    daily = held.where("patients > 0").select("unit_id", "patients", F.explode(F.sequence("day", F.date_sub("until", 1))).alias("day"))
    return (daily.join(t.units.select("unit_id", F.col("name").alias("unit"), "beds"), "unit_id")
            .select("day", "unit_id", "unit", "patients", "beds",
                    F.when(F.col("beds") > 0, 100.0 * F.col("patients") / F.col("beds")).alias("occupancy_pct")))


def readmissions(t: HospitalTables, within_hours: int = 720) -> DataFrame:
    """Per month and unit of discharge: ended episodes, and those followed by another within ``within_hours``.

    A patient's stays that overlap or touch, in whatever unit, are one episode, so a transfer is no return.
    An episode counts where and when its latest exit was; one that is still open has not ended.
    """
    stays = running_or_ended(t.admission).where("discharged_at is null or discharged_at >= admitted_at")
    by_entry = Window.partitionBy("patient_id").orderBy("admitted_at", "admission_id")
    earlier = by_entry.rowsBetween(Window.unboundedPreceding, -1)
    open_before = F.coalesce(F.max(F.col("discharged_at").isNull()).over(earlier), F.lit(False))
    apart = ~open_before & F.coalesce(F.col("admitted_at") > F.max("discharged_at").over(earlier), F.lit(True))
    numbered = stays.withColumn("apart", apart.cast("int")).withColumn("episode", F.sum("apart").over(by_entry))
    episodes = (numbered.groupBy("patient_id", "episode")
                .agg(F.min("admitted_at").alias("entered"), F.max(F.col("discharged_at").isNull()).alias("is_open"),
                     F.max(F.struct("discharged_at", "admission_id", "unit_id")).alias("exit"))
                .withColumn("returned", F.lead("entered").over(Window.partitionBy("patient_id").orderBy("episode"))))
    back = F.col("returned") <= F.col("exit.discharged_at") + F.make_dt_interval(hours=F.lit(within_hours))
    return (episodes.where("not is_open")
            .groupBy(month_start(F.col("exit.discharged_at")).alias("month"), F.col("exit.unit_id").alias("unit_id"))
            .agg(F.count("*").alias("discharges"), F.count_if(back).alias("readmitted"))
            .withColumn("readmitted_pct", 100.0 * F.col("readmitted") / F.col("discharges")))
