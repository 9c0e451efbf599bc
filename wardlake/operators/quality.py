"""Table-wide integrity checks: values, keys, references and roster overlaps.

The hospital system checks one row at write time; these jobs check whole tables
and return the offending rows, so that a load from any source can be audited.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.schema import (BLOOD_TYPES, DEGREES, LENGTH_LIMITS, PERIODS, PRIMARY_KEYS,
                             RESIDENCY_YEARS, RISK_LEVELS, UNIQUE_KEYS, UNIT_KINDS, WEEKDAYS)
from wardlake.sources.tables import HospitalTables, spread

QUALITY_TABLES = ["person", "patient", "professional", "allergy", "care_unit", "med_procedure",
                  "encounter", "performed", "duty_shift", "admission"]


def _key_text(cols: list[str]) -> Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# --------------------------------------------------------------------------- keys

def duplicate_keys(t: HospitalTables) -> DataFrame:
    """(table_name, rule, key, rows) for every primary or unique key value held by 2+ rows."""
    found = []
    for table in QUALITY_TABLES:
        rules = {"pk": PRIMARY_KEYS[table], **UNIQUE_KEYS.get(table, {})}
        df = t.table(table)
        for rule, cols in rules.items():
            not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
            found.append(df.where(not_null).groupBy(*cols).agg(F.count("*").alias("rows"))
                         .where(F.col("rows") > 1)
                         .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                                 _key_text(cols).alias("key"), "rows"))
    return _union(found)


# --------------------------------------------------------------------------- references

def _orphans(child: DataFrame, table: str, rule: str, key_cols: list[str], fk: Column,
             parent_ids: DataFrame, exploded: bool = False, many: bool = False) -> DataFrame:
    """Rows of ``child`` whose reference is not among ``parent_ids.id``.

    The child's distinct reference values are compared with the parent first;
    only the few missing values are joined back to the child rows. ``many`` says that
    there are about as many values as rows, so they are dealt over more tasks.
    """
    refs = child.select(*key_cols, (F.explode(fk) if exploded else fk).alias("missing_id")) \
        .where(F.col("missing_id").isNotNull())
    values = refs.select("missing_id")
    missing = ((spread(values, "missing_id", child.count()) if many else values).distinct()
               .join(parent_ids.select(F.col("id").alias("missing_id")), "missing_id", "left_anti"))
    return (refs.join(missing, "missing_id", "left_semi")
            .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                    _key_text(key_cols).alias("key"), "missing_id")
            .distinct())


def orphan_rows(t: HospitalTables) -> DataFrame:
    """(table_name, rule, key, missing_id) for every reference that points at nothing."""
    person = t.person.select(F.col("person_id").alias("id"))
    patient = t.patient.select(F.col("patient_id").alias("id"))
    residents = t.residents().select(F.col("resident_id").alias("id"))
    preceptors = t.preceptors().select(F.col("preceptor_id").alias("id"))
    units = t.units.select(F.col("unit_id").alias("id"))
    encounter = t.encounter.select(F.col("encounter_id").alias("id"))
    procedures = t.procedures.select(F.col("procedure_id").alias("id"))
    allergy = t.allergy.select(F.col("allergy_id").alias("id"))
    enc, shift, adm = t.encounter, t.duty_shift, t.admission
    checks = [
        _orphans(t.patient, "patient", "person", ["patient_id"], F.col("patient_id"), person),
        _orphans(t.patient, "patient", "allergy", ["patient_id"], F.col("allergy_ids"), allergy, exploded=True),
        _orphans(t.professional, "professional", "person", ["person_id"], F.col("person_id"), person),
        _orphans(enc, "encounter", "patient", ["encounter_id"], F.col("patient_id"), patient),
        _orphans(enc, "encounter", "resident", ["encounter_id"], F.col("resident_id"), residents),
        _orphans(enc, "encounter", "preceptor", ["encounter_id"], F.col("preceptor_id"), preceptors),
        _orphans(enc, "encounter", "unit", ["encounter_id"], F.col("unit_id"), units),
        _orphans(shift, "duty_shift", "resident", ["shift_id"], F.col("resident_id"), residents),
        _orphans(shift, "duty_shift", "preceptor", ["shift_id"], F.col("preceptor_id"), preceptors),
        _orphans(shift, "duty_shift", "unit", ["shift_id"], F.col("unit_id"), units),
        _orphans(t.performed, "performed", "encounter", ["encounter_id", "procedure_id"],
                 F.col("encounter_id"), encounter, many=True),
        _orphans(t.performed, "performed", "procedure", ["encounter_id", "procedure_id"],
                 F.col("procedure_id"), procedures),
        _orphans(adm, "admission", "patient", ["admission_id"], F.col("patient_id"), patient),
        _orphans(adm, "admission", "unit", ["admission_id"], F.col("unit_id"), units),
    ]
    return _union(checks)


# --------------------------------------------------------------------------- roster

def shift_overlaps(shifts: DataFrame) -> DataFrame:
    """Ordered pairs of shifts of one resident in the same weekly slot but different units."""
    a = shifts.select("shift_id", "unit_id", "resident_id", "weekday", "period")
    b = shifts.select(F.col("shift_id").alias("other_shift_id"), F.col("unit_id").alias("other_unit_id"),
                      F.col("resident_id").alias("b_res"), F.col("weekday").alias("b_wd"),
                      F.col("period").alias("b_per"))
    cond = ((a["resident_id"] == b["b_res"]) & (a["weekday"] == b["b_wd"]) & (a["period"] == b["b_per"])
            & (a["unit_id"] != b["other_unit_id"]))
    return a.join(b, cond).select("shift_id", "other_shift_id", "resident_id", "weekday", "period",
                                  "other_unit_id")


# --------------------------------------------------------------------------- values

def _blank(c: str) -> Column:
    return F.col(c).isNotNull() & (F.trim(F.col(c)) == "")


def _not_in(c: str, allowed: list[str]) -> Column:
    return F.col(c).isNotNull() & ~F.col(c).isin(*allowed)


def _value_rules(table: str, as_of: dt.date) -> dict[str, Column]:
    """Named value checks of a table; a check that is NULL passes."""
    today = F.lit(as_of)
    rules: dict[str, Column] = {}
    if table == "person":
        rules["national_id_format"] = F.col("national_id").isNotNull() & ~F.col("national_id").rlike(r"\A[0-9]{11}\z")
        rules["blank_name"] = _blank("name")
        rules["future_birth_date"] = F.col("birth_date") > today
    elif table == "professional":
        rules["blank_specialty"] = _blank("specialty")
        rules["future_hired_on"] = F.col("hired_on") > today
        rules["bad_residency_year"] = _not_in("residency_year", RESIDENCY_YEARS)
        rules["bad_degree"] = _not_in("degree", DEGREES)
    elif table == "patient":
        rules["bad_blood_type"] = _not_in("blood_type", BLOOD_TYPES)
    elif table == "allergy":
        rules["blank_name"] = _blank("name")
    elif table == "care_unit":
        rules["bad_kind"] = _not_in("kind", UNIT_KINDS)
        rules["negative_beds"] = F.col("beds") < 0
    elif table == "med_procedure":
        rules["blank_name"] = _blank("name")
        rules["not_positive_expected_minutes"] = F.col("expected_minutes") <= 0
        rules["bad_risk_level"] = _not_in("risk_level", RISK_LEVELS)
    elif table == "encounter":
        rules["not_positive_duration"] = F.col("duration_minutes") <= 0
    elif table == "performed":
        rules["not_positive_quantity"] = F.col("quantity") <= 0
        rules["not_positive_actual_minutes"] = F.col("actual_minutes") <= 0
    elif table == "duty_shift":
        rules["bad_weekday"] = _not_in("weekday", WEEKDAYS)
        rules["bad_period"] = _not_in("period", PERIODS)
    elif table == "admission":
        rules["exit_before_entry"] = F.col("discharged_at") < F.col("admitted_at")
    return rules


#: Columns the relational schema declares NOT NULL.
NOT_NULL = {
    "person": ["person_id", "name", "national_id", "birth_date", "is_flamengo", "phone"],
    "professional": ["person_id", "license_no", "hired_on", "specialty"],
    "patient": ["patient_id", "blood_type"],
    "allergy": ["allergy_id", "name"],
    "care_unit": ["unit_id", "name", "kind", "beds"],
    "med_procedure": ["procedure_id", "code", "name", "expected_minutes", "risk_level"],
    "encounter": ["encounter_id", "occurred_at", "duration_minutes", "patient_id", "resident_id",
                  "preceptor_id"],
    "performed": ["encounter_id", "procedure_id", "quantity", "actual_minutes", "billed"],
    "duty_shift": ["shift_id", "unit_id", "weekday", "period", "resident_id", "preceptor_id", "version"],
    "admission": ["admission_id", "patient_id", "unit_id", "admitted_at"],
}


def check_violations(t: HospitalTables, as_of: dt.date) -> DataFrame:
    """(table_name, key, rule) for every NOT NULL, length or value check a row breaks."""
    found = []
    for table in QUALITY_TABLES:
        rules: dict[str, Column] = {f"not_null:{c}": F.col(c).isNull() for c in NOT_NULL[table]}
        rules.update({f"too_long:{c}": F.length(F.col(c)) > n for c, n in LENGTH_LIMITS.get(table, {}).items()})
        rules.update(_value_rules(table, as_of))
        failed = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                    for name, cond in rules.items()]), lambda r: r.isNotNull())
        found.append(t.table(table).select(F.lit(table).alias("table_name"),
                                           _key_text(PRIMARY_KEYS[table]).alias("key"),
                                           F.explode(failed).alias("rule")).distinct())
    return _union(found)


def quality_findings(t: HospitalTables, as_of: dt.date) -> DataFrame:
    """Every finding of the four checks as (check, table_name, rule, key, detail)."""
    values = check_violations(t, as_of).select(F.lit("value").alias("check"), "table_name", "rule", "key",
                                               F.lit(None).cast("string").alias("detail"))
    keys = duplicate_keys(t).select(F.lit("key").alias("check"), "table_name", "rule", "key",
                                    F.concat(F.lit("rows="), F.col("rows").cast("string")).alias("detail"))
    refs = orphan_rows(t).select(F.lit("reference").alias("check"), "table_name", "rule", "key",
                                 F.col("missing_id").cast("string").alias("detail"))
    overlaps = shift_overlaps(t.duty_shift).select(
        F.lit("overlap").alias("check"), F.lit("duty_shift").alias("table_name"), F.lit("overlap").alias("rule"),
        F.col("shift_id").cast("string").alias("key"), F.col("other_shift_id").cast("string").alias("detail"))
    return values.unionByName(keys).unionByName(refs).unionByName(overlaps)


def findings_summary(findings: DataFrame) -> DataFrame:
    """Counts of findings per (check, table_name, rule)."""
    return findings.groupBy("check", "table_name", "rule").agg(F.count("*").alias("findings"))
