"""Reports over the hospital tables: listings, rankings, workload and risk summaries.

Each operator takes a :class:`~wardlake.sources.tables.HospitalTables` bundle (plus
its parameters) and returns a lazy DataFrame. The shared pattern is: prune and
de-duplicate the facts on their key, aggregate facts by id first, and only then
attach names and catalogue columns, so that the large side is shuffled once and
the joins that follow see one row per group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.functions.numeric import exact_mean, rounded_ratio
from wardlake.functions.time import (iso_weekday, month_label, month_start, period_number,
                                     weekday_number)
from wardlake.schema import DOCTORATE_DEGREES, NO_UNIT_LABEL, PERIODS, WEEKDAYS
from wardlake.sources.tables import HospitalTables


# --------------------------------------------------------------------------- helpers

def names_of_ids(t: HospitalTables, ids: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """person names for the distinct ids found in ``ids[id_col]``.

    Staff ids used in the facts are few; reducing ``person`` to them first lets
    adaptive execution broadcast the result instead of shuffling the fact table.
    """
    wanted = ids.select(F.col(id_col).alias("person_id")).where(F.col("person_id").isNotNull()).distinct()
    return (t.person.select("person_id", "name").join(wanted, "person_id", "left_semi")
            .select(F.col("person_id").alias(id_col), F.col("name").alias(name_col)))


def residents_with_person(t: HospitalTables) -> DataFrame:
    """(resident_id, residency_year, resident): residents that have a person row."""
    return t.residents().join(t.names("resident_id", "resident"), "resident_id")


def preceptors_with_person(t: HospitalTables) -> DataFrame:
    """(preceptor_id, degree, preceptor): preceptors that have a person row."""
    return t.preceptors().join(t.names("preceptor_id", "preceptor"), "preceptor_id")


def _with_staff_names(t: HospitalTables, df: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Attach resident and preceptor names (inner: rows without a person row drop out).

    The staff ids are looked for in ``ids``, by default ``df``. Where ``df`` is costly to derive, as
    de-duplicated facts are, the table it comes from names the same staff in a mere scan.
    """
    ids = df if ids is None else ids
    res = names_of_ids(t, ids, "resident_id", "resident")
    pre = names_of_ids(t, ids, "preceptor_id", "preceptor")
    return df.join(res, "resident_id").join(pre, "preceptor_id")


def _between(col: str, start: dt.datetime, end: dt.datetime):
    """Half-open timestamp range, written so Parquet statistics can skip row groups."""
    return (F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(end))


# --------------------------------------------------------------------------- listings

def patient_directory(t: HospitalTables) -> DataFrame:
    """Every patient with a person row, with the sorted, de-duplicated allergy names."""
    ids = (t.patient.select("patient_id", F.explode("allergy_ids").alias("allergy_id")))
    names = (ids.join(t.allergy.select("allergy_id", "name"), "allergy_id")
             .groupBy("patient_id").agg(F.array_sort(F.collect_set("name")).alias("allergies")))
    people = t.person.select(F.col("person_id").alias("patient_id"), "name", "national_id", "address")
    return (t.patient.select("patient_id", "insurance_no", "blood_type")
            .join(people, "patient_id")
            .join(names, "patient_id", "left")
            .select("patient_id", "name", "national_id", "address", "insurance_no", "blood_type",
                    F.coalesce("allergies", F.array().cast("array<string>")).alias("allergies")))


def staff_directory(t: HospitalTables) -> DataFrame:
    """One row per (professional, role) with professional and personal data."""
    prof = t.professional.withColumn(
        "role", F.explode(F.filter(F.array(
            F.when(F.col("residency_year").isNotNull(), F.lit("resident")),
            F.when(F.col("degree").isNotNull(), F.lit("preceptor"))), lambda r: r.isNotNull())))
    person = t.person.select("person_id", "name", "national_id", "phone")
    return (prof.join(person, "person_id")
            .select("person_id", "role", "name", "national_id", "phone", "license_no", "hired_on",
                    "specialty",
                    F.when(F.col("role") == "resident", F.col("residency_year")).alias("residency_year"),
                    F.when(F.col("role") == "preceptor", F.col("degree")).alias("degree")))


def role_lookup(t: HospitalTables) -> DataFrame:
    """(role, id, name) of every patient, resident and preceptor that has a person row."""
    roles = (t.patient.select(F.lit("patient").alias("role"), F.col("patient_id").alias("id"))
             .unionByName(t.residents().select(F.lit("resident").alias("role"),
                                               F.col("resident_id").alias("id")))
             .unionByName(t.preceptors().select(F.lit("preceptor").alias("role"),
                                                F.col("preceptor_id").alias("id"))))
    return roles.join(t.person.select(F.col("person_id").alias("id"), "name"), "id") \
        .select("role", "id", "name")


def unit_directory(t: HospitalTables) -> DataFrame:
    """All care units, by name."""
    return t.units.select("unit_id", "name", "kind", "beds").orderBy("name", "unit_id")


def procedure_catalog(t: HospitalTables) -> DataFrame:
    """The catalogue with the stored mean as a double (not recomputed)."""
    return t.procedures.select("procedure_id", "code", "name", "expected_minutes", "risk_level",
                               F.col("avg_actual_minutes").cast("double").alias("avg_actual_minutes"))


def shift_roster(t: HospitalTables, unit_id: int | None = None, weekday: str | None = None,
                 period: str | None = None) -> DataFrame:
    """Weekly roster under optional exact filters, with unit and staff names."""
    shifts = t.duty_shift
    if unit_id is not None:
        shifts = shifts.where(F.col("unit_id") == F.lit(unit_id))
    if weekday is not None:
        shifts = shifts.where(F.col("weekday") == F.lit(weekday))
    if period is not None:
        shifts = shifts.where(F.col("period") == F.lit(period))
    units = t.units.select("unit_id", F.col("name").alias("unit"))
    return (_with_staff_names(t, shifts.join(units, "unit_id"))
            .select("shift_id", "unit_id", "unit", "weekday", "period", "resident_id", "resident",
                    "preceptor_id", "preceptor"))


def encounter_log(t: HospitalTables) -> DataFrame:
    """Every encounter with patient, resident and preceptor names."""
    enc = t.encounters("occurred_at", "duration_minutes", "patient_id", "resident_id", "preceptor_id")
    # the columns keep their names until the end, so that one shuffle of person serves all three roles
    people = t.names("person_id")
    return (_with_staff_names(t, enc, t.encounter).join(people, F.col("patient_id") == F.col("person_id"))
            .select("encounter_id", "occurred_at", "duration_minutes", F.col("name").alias("patient"), "resident",
                    "preceptor"))


def newest_encounter_keys(encounters: DataFrame, n: int) -> DataFrame:
    """The n newest distinct (encounter_id, occurred_at) keys, ties to the higher id.

    Copies of an encounter share its key, so when the m newest rows hold n distinct
    ids they are exactly the n newest encounters. Each try is a per-partition top-m
    (no shuffle of the table); m doubles until enough distinct ids appear or the
    table is exhausted.
    """
    keys = encounters.select("encounter_id", "occurred_at").where(F.col("encounter_id").isNotNull())
    order = [F.desc("occurred_at"), F.desc("encounter_id")]
    m = n
    while True:
        rows = keys.orderBy(*order).limit(m)
        found = rows.distinct()
        if found.count() >= n or rows.count() < m:
            return found.orderBy(*order).limit(n)
        m *= 2


def recent_encounters(t: HospitalTables, n: int = 10) -> DataFrame:
    """The n newest encounters (ties: higher id) with names; position is the rank."""
    top = newest_encounter_keys(t.encounter, n)
    ranked = top.withColumn("position", F.row_number().over(
        Window.orderBy(F.desc("occurred_at"), F.desc("encounter_id"))).cast("int"))
    enc = (t.encounter.join(F.broadcast(ranked.select("encounter_id", "position")), "encounter_id")
           .dropDuplicates(["encounter_id"]))
    patients = names_of_ids(t, enc, "patient_id", "patient")
    return (_with_staff_names(t, enc).join(patients, "patient_id")
            .select("position", "occurred_at", "duration_minutes", "patient", "resident", "preceptor")
            .orderBy("position"))


def latest_encounters(t: HospitalTables) -> DataFrame:
    """Every patient with a person row and their newest encounter (ties: higher id), its staff and procedures.

    Patients without an encounter have nulls; an encounter without catalogued procedures has an empty list.
    """
    newest = (t.encounter.where(F.col("patient_id").isNotNull()).groupBy("patient_id")
              .agg(F.max_by(F.struct("encounter_id", "occurred_at", "duration_minutes", "resident_id", "preceptor_id"),
                            F.struct("occurred_at", "encounter_id")).alias("e")).select("patient_id", "e.*"))
    names = t.person.select(F.col("person_id").alias("staff_id"), "name")
    for role in ("resident", "preceptor"):
        newest = newest.join(names.withColumnsRenamed({"staff_id": f"{role}_id", "name": role}), f"{role}_id", "left")
    found = encounter_procedures(t, newest).groupBy("encounter_id").agg(F.array_sort(F.collect_list(F.struct(
        "procedure", "procedure_id", "code", "risk_level", "quantity", "actual_minutes"))).alias("lines"))
    lines = F.transform(F.coalesce("lines", F.array()), lambda x: F.struct(
        x["code"].alias("code"), x["procedure"].alias("procedure"), x["risk_level"].alias("risk_level"),
        x["quantity"].alias("quantity"), x["actual_minutes"].alias("actual_minutes")))
    return (t.patient.select("patient_id").join(t.names("patient_id", "patient"), "patient_id")
            .join(newest, "patient_id", "left").join(found, "encounter_id", "left")
            .select("patient_id", "patient", "encounter_id", "occurred_at", "duration_minutes", "resident", "preceptor",
                    F.when(F.col("encounter_id").isNotNull(), lines).alias("procedures")))


def patient_encounters(t: HospitalTables, patients: DataFrame) -> DataFrame:
    """Encounter history of the patients in ``patients.patient_id``."""
    enc = (t.encounters("occurred_at", "duration_minutes", "patient_id", "resident_id", "preceptor_id")
           .join(patients.select("patient_id").distinct(), "patient_id", "left_semi"))
    return (_with_staff_names(t, enc)
            .select("patient_id", "encounter_id", "occurred_at", "duration_minutes", "resident",
                    "preceptor"))


def encounter_procedures(t: HospitalTables, encounters: DataFrame) -> DataFrame:
    """Procedure lines, with catalogue data, of the encounters in ``encounters.encounter_id``."""
    lines = (t.performed.join(encounters.select("encounter_id").distinct(), "encounter_id", "left_semi")
             .dropDuplicates(["encounter_id", "procedure_id"]))
    catalog = t.procedures.select("procedure_id", "code", F.col("name").alias("procedure"), "risk_level")
    return (lines.join(catalog, "procedure_id")
            .select("encounter_id", "procedure_id", "code", "procedure", "risk_level", "quantity",
                    "actual_minutes", "note", "billed"))


def encounters_between(t: HospitalTables, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Distinct encounter ids with occurred_at in [start, end)."""
    return t.encounter.where(_between("occurred_at", start, end)).select("encounter_id").distinct()


def admission_history(t: HospitalTables) -> DataFrame:
    """Every stay with patient and unit names; is_open describes the row itself."""
    return (t.admission
            .join(t.names("patient_id", "patient"), "patient_id")
            .join(t.units.select("unit_id", F.col("name").alias("unit")), "unit_id")
            .select("admission_id", "patient_id", "patient", "unit_id", "unit", "admitted_at",
                    "discharged_at", F.col("discharged_at").isNull().alias("is_open")))


# --------------------------------------------------------------------------- analytics

def entity_counts(t: HospitalTables) -> DataFrame:
    """One row of dashboard totals."""
    patients = t.patient.agg(F.count_distinct("patient_id").alias("patients"))
    staff = t.professional.agg(
        F.count_distinct(F.when(F.col("residency_year").isNotNull(), F.col("person_id"))).alias("residents"),
        F.count_distinct(F.when(F.col("degree").isNotNull(), F.col("person_id"))).alias("preceptors"))
    encounters = t.encounter.agg(F.count_distinct("encounter_id").alias("encounters"))
    return patients.crossJoin(staff).crossJoin(encounters) \
        .select("patients", "residents", "preceptors", "encounters")


def resident_avg_duration(t: HospitalTables) -> DataFrame:
    """Mean duration (1 decimal) per resident that has encounters."""
    per = (t.encounters("resident_id", "duration_minutes").groupBy("resident_id")
           .agg(F.count("*").alias("encounters"), F.sum("duration_minutes").alias("total"),
                F.count("duration_minutes").alias("timed")))
    return (per.join(residents_with_person(t), "resident_id")
            .select("resident_id", "resident", "encounters",
                    exact_mean(F.col("total"), F.col("timed"), 1).cast("double").alias("avg_minutes")))


def resident_ranking(t: HospitalTables) -> DataFrame:
    """Every resident numbered 1..n by encounter count (ties: lower id first).

    Residents are numbered among those with the same count; how many have more comes from the histogram
    of counts, which has one row per different count.
    """
    per = t.encounters("resident_id").groupBy("resident_id").agg(F.count("*").alias("n"))
    counted = (residents_with_person(t).join(per, "resident_id", "left")
               .withColumn("encounters", F.coalesce("n", F.lit(0)).cast("long")))
    busier = Window.orderBy(F.desc("encounters")).rowsBetween(Window.unboundedPreceding, -1)
    before = counted.groupBy("encounters").agg(F.count("*").alias("n")).select(
        "encounters", F.coalesce(F.sum("n").over(busier), F.lit(0)).alias("before"))
    among_equals = F.row_number().over(Window.partitionBy("encounters").orderBy("resident_id"))
    return (counted.drop("n").join(before, "encounters")
            .select((F.col("before") + among_equals).cast("int").alias("position"), "resident_id", "resident", "encounters"))


def busy_preceptors(t: HospitalTables, year: int, month: int, more_than: int = 5) -> DataFrame:
    """Preceptors with strictly more than ``more_than`` encounters in the month."""
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    counts = (t.encounter.where(_between("occurred_at", start, end))
              .groupBy("preceptor_id").agg(F.count_distinct("encounter_id").alias("encounters"))
              .where(F.col("encounters") > more_than))
    return (counts.join(preceptors_with_person(t), "preceptor_id")
            .select("preceptor_id", "preceptor", "encounters"))


def _weekday_occurrences(start: F.Column, end: F.Column) -> F.Column:
    """Dates from start to end inclusive."""
    return F.sequence(start, end, F.expr("INTERVAL 1 DAY"))


def monthly_shift_load(t: HospitalTables, as_of: dt.date) -> DataFrame:
    """Shifts per (unit name, resident name) when the weekly roster is laid over as_of's month."""
    first = F.trunc(F.lit(as_of), "month")
    days = _weekday_occurrences(first, F.last_day(F.lit(as_of)))
    shifts = t.duty_shift.select("unit_id", "resident_id", weekday_number(F.col("weekday")).alias("wd"))
    occurrences = shifts.where(F.col("wd") > 0).withColumn(
        "times", F.size(F.filter(days, lambda d: iso_weekday(d) == F.col("wd"))))
    units = t.units.select("unit_id", F.col("name").alias("unit"))
    return (occurrences.join(units, "unit_id").join(t.names("resident_id", "resident"), "resident_id")
            .groupBy("unit", "resident").agg(F.sum("times").cast("long").alias("shifts"))
            .where(F.col("shifts") > 0))


def patients_without_risk(t: HospitalTables, level: str = "ALTO") -> DataFrame:
    """Patients (with a person row) who never had a procedure of the given risk level."""
    risky = t.procedures.where(F.col("risk_level") == F.lit(level)).select("procedure_id")
    risky_encounters = t.performed.join(risky, "procedure_id", "left_semi").select("encounter_id")
    risky_patients = t.encounter.join(risky_encounters, "encounter_id", "left_semi").select("patient_id")
    person = t.person.select(F.col("person_id").alias("patient_id"), "name", "national_id")
    return (t.patient.join(risky_patients, "patient_id", "left_anti").join(person, "patient_id")
            .select("patient_id", "name", "national_id", "insurance_no", "blood_type"))


def unit_wait_time(t: HospitalTables) -> DataFrame:
    """Mean minutes from an encounter to its first procedure start, per unit (all units)."""
    first_start = (t.performed.where(F.col("started_at").isNotNull())
                   .groupBy("encounter_id").agg(F.min("started_at").alias("first_start")))
    waits = (t.encounters("occurred_at", "unit_id").where(F.col("unit_id").isNotNull())
             .join(first_start, "encounter_id")
             .select("unit_id", F.timestamp_diff("MICROSECOND", "occurred_at", "first_start").alias("wait_us")))
    per_unit = waits.groupBy("unit_id").agg(F.count("*").alias("n"), F.sum("wait_us").alias("total_us"))
    return (t.units.select("unit_id", F.col("name").alias("unit")).join(per_unit, "unit_id", "left")
            .select("unit_id", "unit", F.coalesce("n", F.lit(0)).cast("long").alias("encounters"),
                    rounded_ratio(F.col("total_us"), F.col("n") * F.lit(60_000_000), 2)
                    .cast("double").alias("avg_wait_minutes")))


def percent_of_max(df: DataFrame, value: str, fixed_max: float | None = None,
                   out: str = "pct") -> DataFrame:
    """Scale ``value`` against the table's largest value (or ``fixed_max``) as a percentage.

    0 for a NULL value or a maximum <= 0. The maximum is one aggregate row joined to
    every row, so no data reaches the Spark driver.
    """
    if fixed_max is not None:
        top = df.sparkSession.range(1).select(F.lit(float(fixed_max)).alias("__max"))
    else:
        top = df.agg(F.max(F.col(value).cast("double")).alias("__max"))
    scaled = F.when(F.col(value).isNull() | F.col("__max").isNull() | (F.col("__max") <= 0), F.lit(0.0)) \
        .otherwise(F.col(value).cast("double") * 100.0 / F.col("__max"))
    return df.crossJoin(F.broadcast(top)).withColumn(out, scaled).drop("__max")


def unit_wait_share(t: HospitalTables) -> DataFrame:
    """unit_wait_time with each unit's mean as a percentage of the largest unit mean."""
    return percent_of_max(unit_wait_time(t), "avg_wait_minutes", out="pct")


def current_inpatients(t: HospitalTables) -> DataFrame:
    """Patients whose latest stay (ties: higher id) is still open."""
    latest = (t.admission.groupBy("patient_id")
              .agg(F.max_by(F.struct("admission_id", "unit_id", "admitted_at", "discharged_at"),
                            F.struct("admitted_at", "admission_id")).alias("s"))
              .where(F.col("s.discharged_at").isNull())
              .select("patient_id", "s.unit_id", "s.admitted_at"))
    person = t.person.select(F.col("person_id").alias("patient_id"), "name", "national_id")
    return (latest.join(person, "patient_id")
            .join(t.units.select("unit_id", F.col("name").alias("unit")), "unit_id")
            .select("patient_id", "name", "national_id", "unit_id", "unit", "admitted_at"))


def supervision_gaps(t: HospitalTables) -> DataFrame:
    """Shifts supervised without a doctorate (no_doctorate) and residents with no shift (no_shift)."""
    residents = residents_with_person(t)
    shifts = (t.duty_shift.join(residents, "resident_id")
              .join(preceptors_with_person(t), "preceptor_id")
              .join(t.units.select("unit_id", F.col("name").alias("unit")), "unit_id")
              .where(~F.col("degree").isin(*DOCTORATE_DEGREES))
              .select("resident_id", "resident", "residency_year", F.lit("no_doctorate").alias("reason"),
                      "shift_id", "unit", "weekday", "period", "preceptor_id", "preceptor", "degree"))
    idle = (residents.join(t.duty_shift.select("resident_id"), "resident_id", "left_anti")
            .select("resident_id", "resident", "residency_year", F.lit("no_shift").alias("reason")))
    return shifts.unionByName(idle, allowMissingColumns=True)


def cohort_preceptors(t: HospitalTables) -> DataFrame:
    """Preceptors over encounters whose patient is in the football-club cohort."""
    cohort = t.person.where(F.col("is_flamengo") == F.lit(True)).select(F.col("person_id").alias("patient_id"))
    residents = residents_with_person(t).select("resident_id", "resident")
    enc = (t.encounter.select("encounter_id", "patient_id", "resident_id", "preceptor_id")
           .join(cohort, "patient_id", "left_semi")
           .join(residents, "resident_id"))
    per = (enc.groupBy("preceptor_id")
           .agg(F.count_distinct("encounter_id").alias("encounters"),
                F.array_join(F.array_sort(F.collect_set("resident")), ", ").alias("residents")))
    return (per.join(preceptors_with_person(t), "preceptor_id")
            .select("preceptor_id", "preceptor", "degree", "encounters", "residents"))


def resident_risk_share(t: HospitalTables) -> DataFrame:
    """Share (%) of each resident's procedure lines that are of risk ALTO."""
    risk = t.procedures.select("procedure_id", (F.col("risk_level") == "ALTO").alias("high"))
    lines = (t.lines().join(t.encounters("resident_id"), "encounter_id")
             .join(risk, "procedure_id", "left"))
    per = lines.groupBy("resident_id").agg(
        F.count("*").alias("procedures"), F.count_if(F.col("high") == F.lit(True)).alias("high_risk"))
    return (residents_with_person(t).join(per, "resident_id", "left")
            .select("resident_id", "resident", "residency_year",
                    F.coalesce("procedures", F.lit(0)).cast("long").alias("procedures"),
                    F.coalesce("high_risk", F.lit(0)).cast("long").alias("high_risk"),
                    rounded_ratio(F.col("high_risk") * F.lit(100), F.col("procedures"), 2)
                    .cast("double").alias("high_risk_pct")))


def first_free_slot(t: HospitalTables) -> DataFrame:
    """Each resident's first free weekly slot in calendar order (NULLs when all 21 are taken)."""
    slot = (weekday_number(F.col("weekday")) - 1) * 3 + period_number(F.col("period")) - 1
    taken = (t.duty_shift.where((weekday_number(F.col("weekday")) > 0) & (period_number(F.col("period")) > 0))
             .groupBy("resident_id").agg(F.collect_set(slot).alias("taken")))
    free = F.filter(F.sequence(F.lit(0), F.lit(20)),
                    lambda i: ~F.array_contains(F.coalesce(F.col("taken"), F.array().cast("array<int>")), i))
    first = F.element_at(free, 1)
    days = F.array(*[F.lit(d) for d in WEEKDAYS])
    periods = F.array(*[F.lit(p) for p in PERIODS])
    return (t.residents().join(taken, "resident_id", "left")
            .withColumn("slot", F.when(F.size(free) > 0, first))
            .select("resident_id",
                    # guarded: element_at with a NULL index is not reliably NULL
                    F.when(F.col("slot").isNotNull(),
                           F.element_at(days, (F.floor(F.col("slot") / 3) + 1).cast("int"))).alias("weekday"),
                    F.when(F.col("slot").isNotNull(),
                           F.element_at(periods, (F.col("slot") % 3 + 1).cast("int"))).alias("period")))


def roster_calendar(t: HospitalTables, start: dt.date, end: dt.date) -> DataFrame:
    """Dated shifts: each weekly shift on every date of [start, end] with its weekday."""
    days = _weekday_occurrences(F.lit(start), F.lit(end))
    shifts = t.duty_shift.withColumn("wd", weekday_number(F.col("weekday"))).where(F.col("wd") > 0)
    return shifts.select("shift_id", F.explode(F.filter(days, lambda d: iso_weekday(d) == F.col("wd")))
                         .alias("shift_date"), "unit_id", "period", "resident_id", "preceptor_id")


# --------------------------------------------------------------------------- monthly report

def top_procedures(t: HospitalTables, k: int = 3) -> DataFrame:
    """Top k procedures per (month, unit) by distinct encounters; ties to the lower id."""
    enc = t.encounters("occurred_at", "unit_id").select(
        "encounter_id", month_start(F.col("occurred_at")).alias("month"), "unit_id")
    counts = (t.lines().join(enc, "encounter_id")
              .groupBy("month", "unit_id", "procedure_id").agg(F.count("*").alias("times")))
    order = Window.partitionBy("month", "unit_id").orderBy(F.desc("times"), F.asc("procedure_id"))
    return (counts.withColumn("position", F.row_number().over(order).cast("int"))
            .where(F.col("position") <= k))


def monthly_stats(encounters: DataFrame, lines: DataFrame, procedures: DataFrame,
                  units: DataFrame, k: int = 3) -> DataFrame:
    """Monthly unit report from de-duplicated encounters and lines.

    ``encounters`` has encounter_id, occurred_at, duration_minutes, unit_id (one row
    per id); ``lines`` has encounter_id, procedure_id (one row per pair).

    The plan is one linear pipeline, so each input is scanned and shuffled once:
    encounter rows (procedure NULL) and line rows are aggregated together per
    (month, unit, procedure); one small window ranks the procedures of each group;
    one final grouping folds the encounter statistics and the top k into a row.
    """
    enc = encounters.select("encounter_id", month_start(F.col("occurred_at")).alias("month"),
                            "unit_id", "duration_minutes")
    enc_rows = enc.select("month", "unit_id", F.lit(None).cast("long").alias("procedure_id"), "duration_minutes")
    line_rows = (lines.select("encounter_id", "procedure_id").join(enc, "encounter_id")
                 .select("month", "unit_id", "procedure_id", "duration_minutes"))
    grouped = enc_rows.unionByName(line_rows).groupBy("month", "unit_id", "procedure_id").agg(
        F.count("*").alias("n"), F.sum("duration_minutes").alias("total"),
        F.count("duration_minutes").alias("timed"), F.min("duration_minutes").alias("min_minutes"),
        F.max("duration_minutes").alias("max_minutes"))
    is_enc = F.col("procedure_id").isNull()
    order = Window.partitionBy("month", "unit_id").orderBy(is_enc.desc(), F.desc("n"), F.asc("procedure_id"))
    ranked = (grouped.withColumn("position", F.row_number().over(order) - 1)
              .where(F.col("position") <= k)
              .join(procedures.select("procedure_id", "name"), "procedure_id", "left"))
    text = F.concat(F.col("name"), F.lit(" ("), F.col("n").cast("string"), F.lit("x)"))
    listed = F.when(~is_enc & F.col("name").isNotNull(), F.struct(F.col("position"), text.alias("text")))
    folded = ranked.groupBy("month", "unit_id").agg(
        F.max(F.when(is_enc, F.col("n"))).alias("encounters"),
        F.max(F.when(is_enc, F.col("total"))).alias("total"),
        F.max(F.when(is_enc, F.col("timed"))).alias("timed"),
        F.max(F.when(is_enc, F.col("min_minutes"))).alias("min_minutes"),
        F.max(F.when(is_enc, F.col("max_minutes"))).alias("max_minutes"),
        F.array_sort(F.collect_list(listed)).alias("top"))
    unit_names = units.select("unit_id", F.col("name").alias("unit_name"), F.lit(True).alias("known"))
    return folded.join(unit_names, "unit_id", "left").select(
        "month", month_label(F.col("month")).alias("month_label"), "unit_id",
        F.when(F.col("unit_id").isNull() | F.col("known").isNull(), F.lit(NO_UNIT_LABEL))
        .otherwise(F.col("unit_name")).alias("unit"),
        "encounters",
        exact_mean(F.col("total"), F.col("timed"), 2).cast("double").alias("avg_minutes"),
        "min_minutes", "max_minutes",
        F.when(F.size("top") > 0, F.array_join(F.transform("top", lambda r: r["text"]), ", "))
        .alias("top_procedures"))


def monthly_unit_stats(t: HospitalTables, k: int = 3) -> DataFrame:
    """Flagship monthly report per (month, unit): count, mean/min/max duration, top procedures."""
    return monthly_stats(t.encounters("occurred_at", "duration_minutes", "unit_id"), t.lines(),
                         t.procedures, t.units, k)
