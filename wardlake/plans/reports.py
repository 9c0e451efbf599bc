"""Report jobs over a folder of hospital tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators import reports as r
from wardlake.operators import stays
from wardlake.sources.tables import HospitalTables

#: Month the monthly workload reports describe by default.
REPORT_YEAR, REPORT_MONTH = 2026, 7


def _t(spark: SparkSession, source: str) -> HospitalTables:
    return HospitalTables(spark, source)


def monthly_unit_stats(spark: SparkSession, source: str) -> DataFrame:
    """Monthly unit report, newest month first, then unit name."""
    return r.monthly_unit_stats(_t(spark, source)).orderBy(F.desc("month"), "unit", "unit_id")


def top_procedures(spark: SparkSession, source: str) -> DataFrame:
    """Top three procedures per month and unit."""
    return r.top_procedures(_t(spark, source), 3)


def patient_directory(spark: SparkSession, source: str) -> DataFrame:
    return r.patient_directory(_t(spark, source))


def staff_directory(spark: SparkSession, source: str) -> DataFrame:
    return r.staff_directory(_t(spark, source))


def role_lookup(spark: SparkSession, source: str) -> DataFrame:
    return r.role_lookup(_t(spark, source))


def unit_directory(spark: SparkSession, source: str) -> DataFrame:
    return r.unit_directory(_t(spark, source))


def procedure_catalog(spark: SparkSession, source: str) -> DataFrame:
    return r.procedure_catalog(_t(spark, source))


def night_roster_of_unit3(spark: SparkSession, source: str) -> DataFrame:
    """The roster filtered to the night shifts of unit 3 (the emergency room)."""
    return r.shift_roster(_t(spark, source), unit_id=3, period="Noite")


def encounter_log(spark: SparkSession, source: str) -> DataFrame:
    return r.encounter_log(_t(spark, source))


def recent_encounters(spark: SparkSession, source: str) -> DataFrame:
    return r.recent_encounters(_t(spark, source), 10)


def latest_encounter(spark: SparkSession, source: str) -> DataFrame:
    """Every patient with their newest encounter and its procedures."""
    return r.latest_encounters(HospitalTables(spark, source))


def admitted_patient_encounters(spark: SparkSession, source: str) -> DataFrame:
    """Encounter history of every patient with at least one admission."""
    t = _t(spark, source)
    return r.patient_encounters(t, t.admission)


def december_encounter_procedures(spark: SparkSession, source: str) -> DataFrame:
    """Procedure lines of the encounters of December 2026."""
    t = _t(spark, source)
    return r.encounter_procedures(
        t, r.encounters_between(t, dt.datetime(2026, 12, 1), dt.datetime(2027, 1, 1)))


def admission_history(spark: SparkSession, source: str) -> DataFrame:
    return r.admission_history(_t(spark, source))


def entity_counts(spark: SparkSession, source: str) -> DataFrame:
    return r.entity_counts(_t(spark, source))


def resident_avg_duration(spark: SparkSession, source: str) -> DataFrame:
    return r.resident_avg_duration(_t(spark, source))


def resident_ranking(spark: SparkSession, source: str) -> DataFrame:
    return r.resident_ranking(_t(spark, source))


def busy_preceptors(spark: SparkSession, source: str) -> DataFrame:
    """Preceptors with more than five encounters in July 2026."""
    return r.busy_preceptors(_t(spark, source), REPORT_YEAR, REPORT_MONTH, 5)


def monthly_shift_load(spark: SparkSession, source: str) -> DataFrame:
    """Shift load of July 2026 (as of 2026-07-15)."""
    return r.monthly_shift_load(_t(spark, source), dt.date(2026, 7, 15))


def patients_without_risk(spark: SparkSession, source: str) -> DataFrame:
    return r.patients_without_risk(_t(spark, source), "ALTO")


def unit_wait_time(spark: SparkSession, source: str) -> DataFrame:
    return r.unit_wait_time(_t(spark, source))


def unit_wait_share(spark: SparkSession, source: str) -> DataFrame:
    return r.unit_wait_share(_t(spark, source))


def current_inpatients(spark: SparkSession, source: str) -> DataFrame:
    return r.current_inpatients(_t(spark, source))


def supervision_gaps(spark: SparkSession, source: str) -> DataFrame:
    return r.supervision_gaps(_t(spark, source))


def cohort_preceptors(spark: SparkSession, source: str) -> DataFrame:
    return r.cohort_preceptors(_t(spark, source))


def resident_risk_share(spark: SparkSession, source: str) -> DataFrame:
    return r.resident_risk_share(_t(spark, source))


def first_free_slot(spark: SparkSession, source: str) -> DataFrame:
    return r.first_free_slot(_t(spark, source))


def january_roster_calendar(spark: SparkSession, source: str) -> DataFrame:
    """The weekly roster laid over January 2027."""
    return r.roster_calendar(_t(spark, source), dt.date(2027, 1, 1), dt.date(2027, 1, 31))


def bed_occupancy(spark: SparkSession, source: str) -> DataFrame:
    """Beds in use at the end of every day up to 8 January 2027."""
    return stays.bed_occupancy(_t(spark, source), dt.date(2027, 1, 8))


def readmissions(spark: SparkSession, source: str) -> DataFrame:
    """Returns to hospital within 30 days, per month and unit of discharge."""
    return stays.readmissions(_t(spark, source))
