"""Jobs that apply the API request log: each writes its outcomes and changed tables.

Results go to a new folder per run under the session's output root (never over
their input); the returned frame is the written outcome table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions import requests as rq
from wardlake.operators import apply, cascade, intake, messages, rounds, sequential
from wardlake.operators.apply import Applied
from wardlake.schema import REQUEST_OPS
from wardlake.session import fresh_dir
from wardlake.sources.tables import HospitalTables


def _t(spark: SparkSession, source: str) -> HospitalTables:
    return HospitalTables(spark, source)


def write_applied(spark: SparkSession, job: str, applied: Applied) -> DataFrame:
    """Write the changed tables, the rows appended to large tables, and the outcomes.

    Returns the outcomes as written. A large table's new version is its source plus
    the ``<name>_appended`` rows, so a few new rows never rewrite the whole table.
    """
    target = fresh_dir(spark, job)
    for name, frame in applied.tables.items():
        frame.write.parquet(f"{target}/{name}")
    for name, frame in applied.appends.items():
        frame.write.parquet(f"{target}/{name}_appended")
    applied.outcomes.write.parquet(f"{target}/outcomes")
    return spark.read.parquet(f"{target}/outcomes")


def _run(spark: SparkSession, source: str, job: str, op) -> DataFrame:
    t = _t(spark, source)
    return write_applied(spark, job, op(t, t.api_request))


def add_units(spark: SparkSession, source: str) -> DataFrame:
    return _run(spark, source, "add_units", apply.add_units)


def add_performed(spark: SparkSession, source: str) -> DataFrame:
    return _run(spark, source, "add_performed", apply.add_performed)


def remove_unbilled(spark: SparkSession, source: str) -> DataFrame:
    return _run(spark, source, "remove_unbilled", apply.remove_unbilled)


def admit_patients(spark: SparkSession, source: str) -> DataFrame:
    return _run(spark, source, "admit_patients", apply.admit_patients)


def discharge_patients(spark: SparkSession, source: str) -> DataFrame:
    return _run(spark, source, "discharge_patients", apply.discharge_patients)


def add_shifts(spark: SparkSession, source: str) -> DataFrame:
    return _run(spark, source, "add_shifts", apply.add_shifts)


def claim_shifts(spark: SparkSession, source: str) -> DataFrame:
    return _run(spark, source, "claim_shifts", apply.claim_shifts)


def register_patients(spark: SparkSession, source: str) -> DataFrame:
    return _run(spark, source, "register_patients", apply.register_patients)


def patch_patients(spark: SparkSession, source: str) -> DataFrame:
    return _run(spark, source, "patch_patients", apply.patch_patients)


def encounter_bundle_ingest(spark: SparkSession, source: str) -> DataFrame:
    return _run(spark, source, "encounter_bundle_ingest", apply.encounter_bundles)


# --------------------------------------------------------------------------- intake checks

def missing_required(spark: SparkSession, source: str) -> DataFrame:
    return intake.missing_required(_t(spark, source).api_request)


def coerce_feed(spark: SparkSession, source: str) -> DataFrame:
    return intake.coerce_feed(_t(spark, source).api_request)


def quarantine_requests(spark: SparkSession, source: str) -> DataFrame:
    """Write quarantined requests apart (original columns) and return (seq, op, reason)."""
    target = fresh_dir(spark, "quarantine")
    intake.quarantine(_t(spark, source).api_request).write.parquet(target)
    return spark.read.parquet(target).select("seq", "op", "reason")


def validate_request_log(spark: SparkSession, source: str) -> DataFrame:
    return intake.validate_requests(_t(spark, source).api_request)


def assign_ids(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return intake.assign_person_ids(t.api_request, t.person)


def register_staff(spark: SparkSession, source: str) -> DataFrame:
    return _run(spark, source, "register_staff", rounds.register_staff)


def patch_staff(spark: SparkSession, source: str) -> DataFrame:
    return _run(spark, source, "patch_staff", rounds.patch_staff)


def apply_versioned_updates(spark: SparkSession, source: str) -> DataFrame:
    return _run(spark, source, "apply_versioned_updates", sequential.versioned_updates)


def reschedule_shifts(spark: SparkSession, source: str) -> DataFrame:
    return _run(spark, source, "reschedule_shifts", sequential.reschedule_shifts)


def update_units(spark: SparkSession, source: str) -> DataFrame:
    return _run(spark, source, "update_units", rounds.update_units)


def sync_allergies(spark: SparkSession, source: str) -> DataFrame:
    """New allergy sets of patients whose applied patch carries a list; dictionary written too."""
    return _run(spark, source, "sync_allergies", apply.sync_allergies)


#: Statuses that refuse a request and say why.
REFUSALS = ["not_found", "restricted", "key_taken", "blocked_billed"]

#: Operations whose rejections are explained, with the operator that decides them.
EXPLAINED_OPS = {
    "add_unit": apply.add_units, "add_performed": apply.add_performed, "admit_patient": apply.admit_patients,
    "discharge_patient": apply.discharge_patients, "add_shift": apply.add_shifts,
    "register_patient": apply.register_patients, "patch_patient": apply.patch_patients,
    "add_encounter": apply.encounter_bundles, "reschedule_shift": sequential.reschedule_shifts,
    "register_staff": rounds.register_staff, "patch_staff": rounds.patch_staff, "update_unit": rounds.update_units,
    "claim_shift": apply.claim_shifts, "update_shift_version": sequential.versioned_updates,
    "remove_performed": apply.remove_unbilled, "delete_row": cascade.cascade_delete, "rekey_row": cascade.cascade_rekey,
}


def parse_log(t: HospitalTables, path: str) -> DataFrame:
    """Write the requests of all known operations, de-duplicated and parsed, to ``path``, one partition for each operation.

    An operator reads its rows several times; from here it reads only its own ones, without parsing them again.
    """
    requests = rq.requests_of(t.api_request, *REQUEST_OPS)
    requests.write.partitionBy("op").parquet(path)
    return t.spark.read.schema(requests.schema).parquet(path)


def write_outcomes(t: HospitalTables, path: str) -> DataFrame:
    """Decide all requests, operation by operation, and write one log of ``op, seq, status, rule`` to ``path``.

    An operation that tells its refusals by their status alone (a delete that is ``restricted``) has that
    status as its rule.
    """
    requests = parse_log(t, fresh_dir(t.spark, "parsed_requests"))
    ops = requests.select("seq", "op")
    for operator in dict.fromkeys(EXPLAINED_OPS.values()):
        outcomes = operator(t, requests).outcomes
        rule = F.when(F.col("status").isin(REFUSALS), F.col("status"))
        if "rule" in outcomes.columns:
            rule = F.coalesce("rule", rule)
        outcomes.join(ops, "seq").select("op", "seq", "status", rule.alias("rule")).write.mode("append").parquet(path)
    return t.spark.read.parquet(path)


def explain_rejections(spark: SparkSession, source: str) -> DataFrame:
    """Every rejected request of the outcome log with a readable message and remedy."""
    outcomes = write_outcomes(_t(spark, source), fresh_dir(spark, "request_outcomes"))
    return messages.explain(outcomes).select("op", "seq", "status", "rule", "message", "hint")


def cascade_delete(spark: SparkSession, source: str) -> DataFrame:
    return _run(spark, source, "cascade_delete", cascade.cascade_delete)


def cascade_rekey(spark: SparkSession, source: str) -> DataFrame:
    return _run(spark, source, "cascade_rekey", cascade.cascade_rekey)
