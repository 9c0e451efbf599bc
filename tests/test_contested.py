"""Contested changes against a fold over all requests. All requests here are made up."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from tests import serial_model as model
from wardlake.operators import cascade, contested, messages, rounds
from wardlake.plans import change_jobs
from wardlake.sources.tables import HospitalTables

API = "seq long, op string, body string, actor string, received_at timestamp_ntz"
STAFF = "person_id long, license_no string, hired_on date, specialty string, residency_year string, degree string"


def log(spark, requests):
    rows = [(seq, op, json.dumps(body)) for seq, (op, body) in enumerate(requests)]
    return spark.createDataFrame([(*r, "tester", None) for r in rows], API), [{"seq": s, "op": o, "body": b} for s, o, b in rows]


def patch(role, person, **changes):
    return "patch_staff", {"role": role, "person_id": person, "changes": changes}


@pytest.mark.parametrize("seed", range(3))
def test_staff_changes_follow_the_order_of_requests(spark, seed):
    rng = random.Random(seed)
    staff = [{"person_id": k, "license_no": f"L{k % 11}", "hired_on": None, "specialty": "x",
              "residency_year": "R1" if k % 2 else None, "degree": None} for k in range(14)]
    requests = [patch("resident", 1, degree="Doutor"), patch("preceptor", 1, phone="1"), patch("preceptor", 3, phone="1")]
    for _ in range(60):
        changes = {f: v for f, v in (("license_no", f"L{rng.randrange(16)}"), ("degree", rng.choice(["Mestre", "PhD"])),
                                     ("residency_year", "R2"), ("phone", "2")) if rng.random() < 0.4}
        requests.append(patch(rng.choice(["resident", "preceptor"]), rng.randrange(16), **changes))
    api, plain = log(spark, requests)
    t = HospitalTables.of(spark, {
        "professional": spark.createDataFrame([tuple(p.values()) for p in staff], STAFF),
        "person": spark.createDataFrame([(k, "n", None, None) for k in range(14)], "person_id long, name string, phone string, address string")})
    got = {r.seq: (r.status, r.rule) for r in rounds.patch_staff(t, api).outcomes.collect()}
    assert got == model.patch_staff(plain, staff)
    assert got[1] == ("updated", None) and got[2] == ("rejected", "not_found")


def test_first_claims_take_all_or_nothing(spark):
    requests = spark.createDataFrame([(1, "a", "x"), (2, "b", "x"), (3, "b", "y"), (4, "a", "z"), (5, "c", "w")], "seq long, n string, l string")
    got = {r.seq: r.rule for r in contested.settle_first_claims(requests, {"n": "same n", "l": "same l"}).collect()}
    assert got == {1: None, 2: "same l", 3: None, 4: "same n", 5: None}


def test_groups_reach_through_long_chains(spark):
    pairs = spark.createDataFrame([(k, f"k{j}") for k in range(200) for j in (k, k + 1)] + [(500, "other")], "item long, key string")
    groups = {r.item: r.group for r in contested.shared_groups(pairs).collect()}
    assert set(groups.values()) == {0, 500} and groups[500] == 500


def test_deletes_from_one_unit_do_not_wait_for_each_other(spark, monkeypatch):
    """However many shifts of a unit are deleted, the requests settle in the same number of rounds."""
    calls = []
    monkeypatch.setattr(cascade, "_undisturbed", lambda *a, real=cascade._undisturbed: calls.append(1) or real(*a))
    empty = {name: spark.createDataFrame([], schema) for name, schema in cascade_schemas().items()}
    for n in (3, 30):
        calls.clear()
        shifts = spark.createDataFrame([(k, 1, "Segunda", "Manha", 5, 6, 1) for k in range(n)], empty["duty_shift"].schema)
        api, _ = log(spark, [("delete_row", {"table": "duty_shift", "key": k}) for k in range(n)])
        done = cascade.cascade_delete(HospitalTables.of(spark, {**empty, "duty_shift": shifts}), api)
        assert {r.status for r in done.outcomes.collect()} == {"deleted"}
        assert len(calls) == 1


def cascade_schemas():
    from wardlake.schema import SCHEMAS
    return SCHEMAS


@pytest.mark.parametrize("seed", range(2))
def test_key_changes_reach_the_tables(spark, seed):
    """Chains, swaps and freed keys: outcomes and all written tables equal those of one change at a time."""
    rng = random.Random(seed)
    shifts = [(k, k % 3, "Segunda", "Manha", k % 5, k % 4, 1) for k in range(8)]
    units = [(k, f"unit {k}", "UTI", k) for k in range(4)]
    people = [(k, f"{k:011}") for k in range(6)]
    requests = [("rekey_row", {"table": "care_unit", "old_id": a, "new_id": b}) for a, b in ((0, 9), (1, 0), (9, 1), (3, 3), (50, 51))]
    requests += [("rekey_row", {"table": table, "old_id": rng.randrange(10), "new_id": rng.randrange(12)})
                 for table in rng.choices(["person", "care_unit", "duty_shift"], k=60)]
    api, plain = log(spark, requests)
    empty = {name: spark.createDataFrame([], schema) for name, schema in cascade_schemas().items()}
    t = HospitalTables.of(spark, {
        **empty, "duty_shift": spark.createDataFrame(shifts, empty["duty_shift"].schema),
        "care_unit": spark.createDataFrame(units, "unit_id long, name string, kind string, beds int"),
        "person": spark.createDataFrame([(k, None, n, None, None, None, None) for k, n in people], empty["person"].schema)})
    done = cascade.cascade_rekey(t, api)
    want = {"duty_shift": [list(s) for s in shifts], "care_unit": [list(u) for u in units], "person": [list(p) for p in people]}
    pointers = {"duty_shift": [("duty_shift", 0)], "care_unit": [("care_unit", 0), ("duty_shift", 1)],
                "person": [("person", 0), ("duty_shift", 4), ("duty_shift", 5)]}
    outcomes = {}
    for r in plain:
        table, old, new = json.loads(r["body"]).values()
        keys = {row[0] for row in want[table]}
        outcomes[r["seq"]] = "not_found" if old not in keys else "key_taken" if new in keys else "rekeyed"
        if outcomes[r["seq"]] == "rekeyed":
            for name, column in pointers[table]:
                for row in want[name]:
                    row[column] = new if row[column] == old else row[column]
    assert {r.seq: r.status for r in done.outcomes.collect()} == outcomes
    assert {"rekeyed", "key_taken", "not_found"} == set(outcomes.values())
    columns = {"duty_shift": empty["duty_shift"].columns, "care_unit": ["unit_id", "name", "kind", "beds"], "person": ["person_id", "national_id"]}
    for name, rows in want.items():
        assert sorted(map(tuple, done.tables[name].select(*columns[name]).collect())) == sorted(map(tuple, rows))


def test_refused_deletes_are_explained(spark, monkeypatch, tmp_path):
    api, _ = log(spark, [("delete_row", {"table": "duty_shift", "key": 1}), ("add_encounter_bundle", {})])
    empty = {name: spark.createDataFrame([], schema) for name, schema in cascade_schemas().items()}
    monkeypatch.setattr(change_jobs, "EXPLAINED_OPS", {op: change_jobs.EXPLAINED_OPS[op] for op in ("delete_row", "add_encounter")})
    outcomes = change_jobs.write_outcomes(HospitalTables.of(spark, {**empty, "api_request": api}), str(tmp_path / "outcomes"))
    found = {(r.op, r.rule) for r in messages.explain(outcomes).where(F.col("message").isNotNull()).collect()}
    assert found == {("delete_row", "not_found"), ("add_encounter_bundle", "missing_field")}
