"""Declared schemas of the hospital tables and the enumerated values they allow.

Enumerated values are kept as the hospital system stores them (Portuguese codes),
so exported data needs no translation.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DecimalType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampNTZType)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TS = TimestampNTZType()

SCHEMAS: dict[str, StructType] = {
    "person": _struct(("person_id", LongType()), ("name", StringType()),
                      ("national_id", StringType()), ("birth_date", DateType()),
                      ("is_flamengo", BooleanType()), ("phone", StringType()),
                      ("address", StringType())),
    "patient": _struct(("patient_id", LongType()), ("insurance_no", StringType()),
                       ("blood_type", StringType()), ("allergy_ids", ArrayType(LongType()))),
    "professional": _struct(("person_id", LongType()), ("license_no", StringType()),
                            ("hired_on", DateType()), ("specialty", StringType()),
                            ("residency_year", StringType()), ("degree", StringType())),
    "allergy": _struct(("allergy_id", LongType()), ("name", StringType())),
    "care_unit": _struct(("unit_id", LongType()), ("name", StringType()),
                         ("kind", StringType()), ("beds", IntegerType())),
    "med_procedure": _struct(("procedure_id", LongType()), ("code", StringType()),
                             ("name", StringType()), ("expected_minutes", IntegerType()),
                             ("risk_level", StringType()),
                             ("avg_actual_minutes", DecimalType(10, 2))),
    "encounter": _struct(("encounter_id", LongType()), ("occurred_at", TS),
                         ("duration_minutes", IntegerType()), ("patient_id", LongType()),
                         ("resident_id", LongType()), ("preceptor_id", LongType()),
                         ("unit_id", LongType())),
    "performed": _struct(("encounter_id", LongType()), ("procedure_id", LongType()),
                         ("quantity", IntegerType()), ("actual_minutes", IntegerType()),
                         ("note", StringType()), ("billed", BooleanType()),
                         ("started_at", TS)),
    "duty_shift": _struct(("shift_id", LongType()), ("unit_id", LongType()),
                          ("weekday", StringType()), ("period", StringType()),
                          ("resident_id", LongType()), ("preceptor_id", LongType()),
                          ("version", IntegerType())),
    "admission": _struct(("admission_id", LongType()), ("patient_id", LongType()),
                         ("unit_id", LongType()), ("admitted_at", TS), ("discharged_at", TS)),
    "encounter_change": _struct(("seq", LongType()), ("deleted", BooleanType()),
                                ("actor", StringType()), ("changed_at", TS),
                                ("encounter_id", LongType()), ("occurred_at", TS),
                                ("duration_minutes", IntegerType()), ("patient_id", LongType()),
                                ("resident_id", LongType()), ("preceptor_id", LongType()),
                                ("unit_id", LongType())),
    "api_request": _struct(("seq", LongType()), ("received_at", TS), ("actor", StringType()),
                           ("op", StringType()), ("body", StringType())),
}

#: Tables read by the ingest job, in load order.
TABLE_NAMES = list(SCHEMAS)

#: Columns of an encounter row image, in the order images are written.
ENCOUNTER_COLUMNS = ["encounter_id", "occurred_at", "duration_minutes", "patient_id",
                     "resident_id", "preceptor_id", "unit_id"]

#: Primary key of each table (first column, except procedure lines).
PRIMARY_KEYS: dict[str, list[str]] = {
    "person": ["person_id"], "patient": ["patient_id"], "professional": ["person_id"],
    "allergy": ["allergy_id"], "care_unit": ["unit_id"], "med_procedure": ["procedure_id"],
    "encounter": ["encounter_id"], "performed": ["encounter_id", "procedure_id"],
    "duty_shift": ["shift_id"], "admission": ["admission_id"],
}

#: Other unique keys: table -> {rule name: columns}.
UNIQUE_KEYS: dict[str, dict[str, list[str]]] = {
    "person": {"national_id": ["national_id"]},
    "professional": {"license_no": ["license_no"]},
    "allergy": {"name": ["name"]},
    "care_unit": {"name": ["name"]},
    "med_procedure": {"code": ["code"]},
    "duty_shift": {"slot": ["unit_id", "weekday", "period", "resident_id"]},
}

# Allowed values of the enumerated columns, as the hospital system defines them.
BLOOD_TYPES = ["A+", "A-", "B+", "B-", "AB+", "AB-", "O+", "O-"]
DEGREES = ["Especialista", "Mestre", "Doutor", "Pos-Doutor", "Livre-Docente"]
DOCTORATE_DEGREES = ["Doutor", "Pos-Doutor", "Livre-Docente"]
RESIDENCY_YEARS = ["R1", "R2", "R3"]
UNIT_KINDS = ["Enfermaria", "UTI", "Pronto-Socorro", "Ambulatorio"]
RISK_LEVELS = ["BAIXO", "MEDIO", "ALTO"]
WEEKDAYS = ["Segunda", "Terca", "Quarta", "Quinta", "Sexta", "Sabado", "Domingo"]  # Monday first
PERIODS = ["Manha", "Tarde", "Noite"]
AUDIT_OPERATIONS = ["INSERT", "UPDATE", "DELETE"]

#: Unit label the monthly report shows for encounters without a known unit.
NO_UNIT_LABEL = "(sem unidade informada)"

#: Operations the request log may carry.
REQUEST_OPS = ["register_patient", "register_staff", "patch_patient", "patch_staff", "add_unit",
               "update_unit", "add_shift", "claim_shift", "reschedule_shift",
               "update_shift_version", "add_encounter", "add_encounter_bundle", "add_performed",
               "remove_performed", "admit_patient", "discharge_patient", "delete_row", "rekey_row"]

# Column length limits of the relational schema.
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "person": {"name": 120, "national_id": 11, "phone": 20, "address": 150},
    "professional": {"license_no": 20, "specialty": 80},
    "patient": {"insurance_no": 30, "blood_type": 3},
    "allergy": {"name": 80},
    "care_unit": {"name": 80, "kind": 20},
    "med_procedure": {"code": 20, "name": 120, "risk_level": 5},
    "duty_shift": {"weekday": 10, "period": 10},
}
