"""Loading helpers: schema evolution, idempotent seeding and dense ids."""

from __future__ import annotations

import datetime as dt
from wardlake.sources import tables
from wardlake.sources.ingest import evolve_schema
from wardlake.sources.seed import load_if_empty


def test_evolve_schema_adds_later_columns(spark):
    # made-up legacy rows without unit_id (encounter) and without version (shift)
    old = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, 8, 0), 30, 5, 6, 7)],
                                "encounter_id long, occurred_at timestamp_ntz, duration_minutes int, patient_id long, "
                                "resident_id long, preceptor_id long")
    new = evolve_schema(old, "encounter")
    assert new.columns[-1] == "unit_id" and new.first().unit_id is None
    shifts = spark.createDataFrame([(1, 2, "Segunda", "Manha", 3, 4, None)],
                                   "shift_id long, unit_id long, weekday string, period string, resident_id long, "
                                   "preceptor_id long, version int")
    assert evolve_schema(shifts, "duty_shift").first().version == 1
    assert evolve_schema(evolve_schema(shifts, "duty_shift"), "duty_shift").collect() == \
        evolve_schema(shifts, "duty_shift").collect()


def test_load_if_empty_is_idempotent(spark):
    seed = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    empty = spark.createDataFrame([], "id long, v string")
    once = load_if_empty(empty, seed)
    assert sorted(once.collect()) == sorted(seed.collect())
    assert sorted(load_if_empty(once, seed).collect()) == sorted(once.collect())
    full = spark.createDataFrame([(9, "z")], "id long, v string")
    assert load_if_empty(full, seed).collect() == full.collect()


def test_large_fact_tables_are_dealt_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(tables, "TASK_ROWS", 10)
    lines = spark.range(400).selectExpr("id % 200 AS encounter_id", "1L AS procedure_id")
    encounters = spark.range(200).selectExpr("id AS encounter_id")
    t = tables.HospitalTables.of(spark, {"performed": lines, "encounter": encounters})
    for found, tasks in ((t.lines(), 40), (t.encounters(), 20)):
        assert found.count() == 200 and found.rdd.getNumPartitions() == tasks
