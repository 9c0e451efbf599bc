"""Bulk changes settled at once in Spark equal the requests applied one at a time."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import serial_model as model
from tests.conftest import data_root
from wardlake.functions import requests as rq
from wardlake.operators import apply
from wardlake.plans import change_jobs
from wardlake.session import fresh_dir
from wardlake.sources.tables import HospitalTables

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def folder_of(name):
    return os.path.join(data_root(), name)


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark):
    folder = folder_of(request.param)
    return folder, HospitalTables(spark, folder), rows(folder, "api_request")


def test_add_units(case):
    folder, t, api = case
    want = model.add_units(api, rows(folder, "care_unit"))
    got = {r.seq: (r.status, r.rule, r.id) for r in apply.add_units(t, t.api_request).outcomes.collect()}
    assert got == want


def test_add_performed(case):
    folder, t, api = case
    want = model.add_performed(api, rows(folder, "encounter"), rows(folder, "med_procedure"),
                               rows(folder, "performed"))
    got = {r.seq: (r.status, r.rule) for r in apply.add_performed(t, t.api_request).outcomes.collect()}
    assert got == want


def test_remove_unbilled(case):
    folder, t, api = case
    want = model.remove_unbilled(api, rows(folder, "performed"))
    got = {r.seq: r.status for r in apply.remove_unbilled(t, t.api_request).outcomes.collect()}
    assert got == want


def test_admit_patients(case):
    folder, t, api = case
    want = model.admit_patients(api, rows(folder, "admission"), rows(folder, "patient"), rows(folder, "care_unit"))
    got = {r.seq: (r.status, r.rule, r.id) for r in apply.admit_patients(t, t.api_request).outcomes.collect()}
    assert got == want


def test_discharge_patients(case):
    folder, t, api = case
    want = model.discharge_patients(api, rows(folder, "admission"))
    got = {r.seq: (r.status, r.rule, r.id) for r in apply.discharge_patients(t, t.api_request).outcomes.collect()}
    assert got == want


@pytest.mark.parametrize("op", ["add_shift", "claim_shift"])
def test_shifts(case, op):
    folder, t, api = case
    want = model.shifts(api, rows(folder, "duty_shift"), rows(folder, "care_unit"), rows(folder, "professional"), op)
    fn = apply.add_shifts if op == "add_shift" else apply.claim_shifts
    got = {r.seq: (r.status, r.rule, r.id) for r in fn(t, t.api_request).outcomes.collect()}
    assert got == want


def test_register_patients(case):
    folder, t, api = case
    want = model.register_patients(api, rows(folder, "person"))
    got = {r.seq: (r.status, r.rule, r.id) for r in apply.register_patients(t, t.api_request).outcomes.collect()}
    assert got == want


def test_patch_patients(case):
    folder, t, api = case
    want = model.patch_patients(api, rows(folder, "patient"))
    got = {r.seq: (r.status, r.rule) for r in apply.patch_patients(t, t.api_request).outcomes.collect()}
    assert got == want


def test_register_staff(case):
    from wardlake.operators import rounds
    folder, t, api = case
    want = model.register_staff(api, rows(folder, "person"), rows(folder, "professional"))
    got = {r.seq: (r.status, r.rule, r.id) for r in rounds.register_staff(t, t.api_request).outcomes.collect()}
    assert got == want


def test_patch_staff(case):
    from wardlake.operators import rounds
    folder, t, api = case
    want = model.patch_staff(api, rows(folder, "professional"))
    got = {r.seq: (r.status, r.rule) for r in rounds.patch_staff(t, t.api_request).outcomes.collect()}
    assert got == want


def test_versioned_updates(case):
    from wardlake.operators import sequential
    folder, t, api = case
    want = model.versioned_updates(api, rows(folder, "duty_shift"), rows(folder, "professional"))
    got = {r.seq: (r.status, r.rule, r.version)
           for r in sequential.versioned_updates(t, t.api_request).outcomes.collect()}
    assert got == want


def test_update_units(case):
    from wardlake.operators import rounds
    folder, t, api = case
    want = model.update_units(api, rows(folder, "care_unit"))
    got = {r.seq: (r.status, r.rule) for r in rounds.update_units(t, t.api_request).outcomes.collect()}
    assert got == want


TABLES = ["person", "patient", "professional", "allergy", "care_unit", "med_procedure", "encounter", "performed",
          "duty_shift", "admission"]


def test_cascade_delete(case):
    from wardlake.operators import cascade
    folder, t, api = case
    want = model.cascade_delete(api, {n: rows(folder, n) for n in TABLES})
    got = {r.seq: r.status for r in cascade.cascade_delete(t, t.api_request).outcomes.collect()}
    assert got == want


def test_cascade_rekey(case):
    from wardlake.operators import cascade
    folder, t, api = case
    want = model.cascade_rekey(api, {n: rows(folder, n) for n in TABLES})
    got = {r.seq: r.status for r in cascade.cascade_rekey(t, t.api_request).outcomes.collect()}
    assert got == want


def test_sync_allergies(case):
    folder, t, api = case
    want = model.sync_allergies(api, rows(folder, "patient"), rows(folder, "allergy"))
    got = apply.sync_allergies(t, t.api_request).outcomes.collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_reschedule_shifts(case):
    from wardlake.operators import sequential
    folder, t, api = case
    want = model.reschedule_shifts(api, rows(folder, "duty_shift"), rows(folder, "professional"))
    got = {r.seq: (r.status, r.rule, r.moved) for r in sequential.reschedule_shifts(t, t.api_request).outcomes.collect()}
    assert got == want


def test_encounter_bundles(case):
    folder, t, api = case
    want = model.encounter_bundles(api, rows(folder, "encounter"), rows(folder, "patient"),
                                   rows(folder, "professional"), rows(folder, "care_unit"), rows(folder, "med_procedure"))
    got = {r.seq: (r.status, r.rule, r.encounter_id)
           for r in apply.encounter_bundles(t, t.api_request).outcomes.collect()}
    assert got == want


def test_bundle_with_a_non_object_line_is_missing_fields(spark):
    import datetime as dt
    folder = folder_of("sf0.001")
    t = HospitalTables(spark, folder)
    enc = rows(folder, "encounter")[0]
    proc = rows(folder, "med_procedure")[0]["procedure_id"]
    base = ('{"occurred_at": "2026-01-05 10:00", "duration_minutes": 30, "patient_id": %d, "resident_id": %d, '
            '"preceptor_id": %d, "procedures": %s}')
    # made-up requests: one bundle with a stray number among its lines, one with a line given as a string
    bodies = [base % (enc["patient_id"], enc["resident_id"], enc["preceptor_id"],
                      '[{"procedure_id": %d, "quantity": 1, "actual_minutes": 5}, 7]' % proc),
              base % (enc["patient_id"], enc["resident_id"], enc["preceptor_id"], '["x"]')]
    api = spark.createDataFrame([(i + 1, dt.datetime(2026, 1, 5), "tester", "add_encounter_bundle", b)
                                 for i, b in enumerate(bodies)],
                                "seq long, received_at timestamp_ntz, actor string, op string, body string")
    got = {r.seq: (r.status, r.rule) for r in apply.encounter_bundles(t, api).outcomes.collect()}
    assert got == {1: ("rejected", "missing_field"), 2: ("rejected", "missing_field")}


def test_encounter_verdicts_are_reached_without_the_request_texts(spark, monkeypatch):
    t = HospitalTables(spark, folder_of("sf0.001"))
    enc = t.encounter.where("patient_id IS NOT NULL").first()
    given = '"occurred_at": "2026-01-05 10:00", "duration_minutes": 30, "resident_id": %d, "preceptor_id": %d' % (
        enc.resident_id, enc.preceptor_id)
    good = '{%s, "patient_id": %d, "procedures": %%s}' % (given, enc.patient_id)
    # made-up requests, one of them logged twice
    log = [(1, "add_encounter_bundle", good % "null"), (1, "add_encounter_bundle", good % "null"),
           (2, "add_encounter_bundle", good % '"none"'), (3, "add_encounter", good % '"none"'), (4, "add_encounter", None),
           (5, "add_encounter", "{%s}" % given), (6, "add_encounter", '{%s, "patient_id": "x"}' % given),
           (7, "add_encounter", '{%s, "patient_id": -1}' % given), (8, None, good % "[]"), (9, "add_encounter_bundle", good % "[]")]
    api = spark.createDataFrame([(seq, None, None, op, body) for seq, op, body in log],
                                "seq long, received_at timestamp_ntz, actor string, op string, body string")
    kept = []
    monkeypatch.setattr(apply, "settle", lambda df, f=apply.settle: kept.append(df) or f(df))
    got = sorted((r.seq, r.rule) for r in apply.encounter_bundles(t, api).outcomes.collect())
    assert got == [(1, None), (2, "bad_value"), (3, None), (4, "bad_json"), (5, "missing_field"), (6, "bad_value"),
                   (7, "unknown_patient"), (9, None)]
    verdicts = [df for df in kept if "rule" in df.columns]
    assert verdicts and not any({rq.BODY, "procs_json", "procs"} & set(df.columns) for df in verdicts)


def test_parsed_log_is_decided_like_the_raw_one(spark):
    rows = [(1, "add_unit", '{"name": "Made up", "kind": "UTI", "beds": 2}'), (1, "add_unit", '{"name": "Made up", "kind": "UTI", "beds": 2}'),
            (2, "add_unit", "{"), (3, "update_unit", "{}"), (4, "ADD_UNIT", "{}")]
    log = spark.createDataFrame(rows, "seq long, op string, body string")
    t = HospitalTables.of(spark, {"api_request": log})
    parsed = change_jobs.parse_log(t, fresh_dir(spark, "parsed"))
    assert sorted(r.seq for r in parsed.collect()) == [1, 2, 3]
    again = rq.requests_of(parsed.withColumn("body", F.lit(None).cast("string")), "add_unit")
    assert {r.seq: r.b and r.b["beds"] for r in again.collect()} == {1: "2", 2: None}
