"""Deletes that name the same rows many times."""

from __future__ import annotations

import datetime as dt
import json

from wardlake.operators import cascade
from wardlake.schema import SCHEMAS
from wardlake.sources.tables import HospitalTables

NOON = dt.datetime(2026, 7, 3, 12)


def test_repeated_deletes_take_a_fixed_number_of_steps(spark, monkeypatch):
    """A unit can go once its only encounter has gone; asking more often takes no further steps."""
    steps = []
    monkeypatch.setattr(cascade, "settle", lambda df, settle=cascade.settle: steps.append(1) or settle(df))
    frames = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    frames["care_unit"] = spark.createDataFrame([(1, "Norte", "UTI", 4)], SCHEMAS["care_unit"])
    frames["encounter"] = spark.createDataFrame([(5, NOON, 30, 1, 2, 3, 1)], SCHEMAS["encounter"])
    t = HospitalTables.of(spark, frames)
    taken = []
    for repeats in (1, 6):
        wanted = [("care_unit", 1)] * repeats + [("encounter", 5)] + [("care_unit", 1)] * repeats
        log = [(i, NOON, "ana", "delete_row", json.dumps({"table": name, "key": key})) for i, (name, key) in enumerate(wanted)]
        steps.clear()
        applied = cascade.cascade_delete(t, spark.createDataFrame(log, SCHEMAS["api_request"]))
        found = [r.status for r in applied.outcomes.orderBy("seq").collect()]
        assert found == ["restricted"] * repeats + ["deleted"] * 2 + ["not_found"] * (repeats - 1)
        assert applied.tables["care_unit"].isEmpty()
        taken.append(len(steps))
    assert taken[0] == taken[1]
