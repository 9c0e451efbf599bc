"""Changes whose outcome depends on the previous change of the same key.

An optimistic-lock update compares against the version the previous update left;
a reschedule moves shifts that earlier reschedules may have moved. Such a chain is
sequential per key, so each key's rows are streamed through a small fold in
``seq`` order: rows are hash-partitioned by key and sorted within partitions, and
``mapInPandas`` walks them carrying only the current key's state. Keys run in
parallel across tasks, and no key's rows are gathered into one in-memory group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlake.functions import requests as rq
from wardlake.functions.materialize import settle
from wardlake.operators.apply import Applied, flag_in
from wardlake.schema import PERIODS, WEEKDAYS
from wardlake.sources.tables import HospitalTables


def fold_in_order(rows: DataFrame, key: str, order: list[str],
                  step: Callable[[object, dict], tuple[object, list[dict]]], schema: str) -> DataFrame:
    """Stream each key's rows, sorted by ``order``, through ``step(state, row) -> (state, out_rows)``.

    ``state`` starts as None for every key. Output rows must match ``schema``.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = object(), None
        for batch in batches:
            out: list[dict] = []
            for row in batch.to_pylist():  # keeps large ids exact beside nulls
                if row[key] != current:
                    current, state = row[key], None
                state, emitted = step(state, row)
                out.extend(emitted)
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    return rows.repartition(key).sortWithinPartitions(key, *order).mapInArrow(run, schema)


def _none(value):
    return None if value is None or (isinstance(value, float) and pd.isna(value)) else value


# --------------------------------------------------------------------------- optimistic locking

_VERSION_SCHEMA = "seq long, status string, rule string, version int, shift_id long, preceptor_id long"


def _version_step(state, row):
    if row["kind"] == 0:  # the stored shift opens the chain
        preceptor = _none(row["preceptor_id"])
        return {"version": int(row["version"]), "preceptor": None if preceptor is None else int(preceptor)}, []
    rule = None
    version = state["version"]
    if _none(row["static"]) is not None:  # a field check failed: nothing changes, the version is reported
        rule = row["static"]
    elif int(row["expected_version"]) != version:
        rule = "version_conflict"
    elif not row["preceptor_ok"]:
        rule = "unknown_preceptor"
    else:
        new = int(row["preceptor_id"])
        if new != state["preceptor"]:
            state = {"version": version + 1, "preceptor": new}
    out = {"seq": row["seq"], "status": "applied" if rule is None else "rejected", "rule": rule,
           "version": state["version"], "shift_id": row["shift_id"], "preceptor_id": state["preceptor"]}
    return state, [out]


def versioned_updates(t: HospitalTables, api_request: DataFrame) -> Applied:
    """Change a shift's preceptor only when the expected version matches, then bump it.

    Writing the same preceptor again applies without a new version.
    """
    req = rq.requests_of(api_request, "update_shift_version").select(
        "seq", rq.BODY, rq.long_field("shift_id").alias("shift_id"),
        rq.int_field("expected_version").alias("expected_version"),
        rq.long_field("preceptor_id").alias("preceptor_id"))
    req = flag_in(req, "shift_id", t.duty_shift, "shift_id", "found")
    preceptors = t.professional.where(F.col("degree").isNotNull()).select("person_id")
    req = flag_in(req, "preceptor_id", preceptors, "person_id", "preceptor_ok")
    static = rq.first_rule(
        ("bad_json", ~rq.body_ok()),
        ("missing_field", rq.any_missing("shift_id", "expected_version", "preceptor_id")),
        ("bad_value", rq.bad(F.col("shift_id"), "shift_id") | rq.bad(F.col("expected_version"), "expected_version")
         | rq.bad(F.col("preceptor_id"), "preceptor_id")),
        ("not_found", ~F.col("found")))
    req = req.withColumn("static", static)
    # requests naming an existing shift go through its chain, even when a field check failed
    on_shift = F.col("shift_id").isNotNull() & F.col("found") & (F.col("static").isNull()
                                                                 | F.col("static").isin("missing_field", "bad_value"))
    req = req.withColumn("on_shift", on_shift)
    chained = req.where("on_shift").select(
        F.lit(1).alias("kind"), "seq", "shift_id", "expected_version", "preceptor_id", "preceptor_ok", "static",
        F.lit(None).cast("int").alias("version"))
    shifts = t.duty_shift.join(chained.select("shift_id").distinct(), "shift_id", "left_semi").select(
        F.lit(0).alias("kind"), F.lit(None).cast("long").alias("seq"), "shift_id",
        F.lit(None).cast("int").alias("expected_version"), "preceptor_id", F.lit(True).alias("preceptor_ok"),
        F.lit(None).cast("string").alias("static"), F.coalesce("version", F.lit(1)).alias("version"))
    folded = settle(fold_in_order(shifts.unionByName(chained), "shift_id", ["kind", "seq"], _version_step,
                                  _VERSION_SCHEMA))
    rejected = req.where(~F.col("on_shift")).select(
        "seq", F.lit("rejected").alias("status"), F.col("static").alias("rule"),
        F.lit(None).cast("int").alias("version"))
    outcomes = folded.select("seq", "status", "rule", "version").unionByName(rejected)
    final = (folded.where(F.col("status") == "applied").groupBy("shift_id")
             .agg(F.max_by(F.struct("version", "preceptor_id"), "seq").alias("last")))
    roster = (t.duty_shift.join(final, "shift_id", "left")
              .select("shift_id", "unit_id", "weekday", "period", "resident_id",
                      F.coalesce("last.preceptor_id", "preceptor_id").alias("preceptor_id"),
                      F.coalesce("last.version", F.coalesce("version", F.lit(1))).alias("version")))
    return Applied(outcomes, {"duty_shift": roster})


# --------------------------------------------------------------------------- reschedules

_MOVE_SCHEMA = ("seq long, status string, rule string, moved int, resident_id long, shift_id long, "
                "weekday string, period string")


def _move_step(state, row):
    if row["kind"] == 0:  # one of the resident's stored shifts
        shifts = state or {}
        shifts[row["shift_id"]] = (row["unit_id"], row["weekday"], row["period"])
        return shifts, []
    shifts = state or {}
    src = (row["from_weekday"], row["from_period"])
    dst = (row["to_weekday"], row["to_period"])
    rule = None
    moving = [sid for sid, (_, wd, per) in shifts.items() if (wd, per) == src]
    at_target = [shifts[sid][0] for sid, (_, wd, per) in shifts.items() if (wd, per) == dst]
    moving_units = {shifts[sid][0] for sid in moving}
    if not row["resident_ok"]:
        rule = "unknown_resident"
    elif dst[0] not in WEEKDAYS:
        rule = "bad_weekday"
    elif dst[1] not in PERIODS:
        rule = "bad_period"
    elif src == dst:
        rule = "same_slot"
    elif not moving:
        rule = "no_source_shift"
    elif moving_units & set(at_target):
        rule = "conflict"
    elif at_target or len(moving_units) > 1:
        rule = "overlap"
    out = [{"seq": row["seq"], "status": "moved" if rule is None else "rejected", "rule": rule,
            "moved": 0 if rule else len(moving), "resident_id": row["resident_id"], "shift_id": None,
            "weekday": None, "period": None}]
    if rule is None:
        for sid in moving:
            unit = shifts[sid][0]
            shifts[sid] = (unit, dst[0], dst[1])
            out.append({"seq": row["seq"], "status": "shift", "rule": None, "moved": None,
                        "resident_id": row["resident_id"], "shift_id": sid, "weekday": dst[0], "period": dst[1]})
    return shifts, out


def reschedule_shifts(t: HospitalTables, api_request: DataFrame) -> Applied:
    """Move all of a resident's shifts between weekly slots, keeping unit and preceptor.

    Rules in order: unknown resident, bad target day, bad target period, same slot,
    nothing at the source, a moving shift's unit already holds the target
    (conflict), and the target held in another unit or moving shifts of two units
    into one slot (overlap). A rejected request moves nothing.
    """
    fields = ["resident_id", "from_weekday", "from_period", "to_weekday", "to_period"]
    req = rq.requests_of(api_request, "reschedule_shift").select(
        "seq", rq.BODY, rq.long_field("resident_id").alias("resident_id"),
        *[rq.raw(f).alias(f) for f in fields[1:]])
    residents = t.professional.where(F.col("residency_year").isNotNull()).select("person_id")
    req = flag_in(req, "resident_id", residents, "person_id", "resident_ok")
    static = rq.first_rule(("bad_json", ~rq.body_ok()), ("missing_field", rq.any_missing(*fields)),
                           ("bad_value", rq.bad(F.col("resident_id"), "resident_id")))
    req = req.withColumn("static", static)
    chained = req.where(F.col("static").isNull()).select(
        F.lit(1).alias("kind"), "seq", "resident_id", "resident_ok", *fields[1:],
        F.lit(None).cast("long").alias("shift_id"), F.lit(None).cast("long").alias("unit_id"),
        F.lit(None).cast("string").alias("weekday"), F.lit(None).cast("string").alias("period"))
    stored = t.duty_shift.join(chained.select("resident_id").distinct(), "resident_id", "left_semi").select(
        F.lit(0).alias("kind"), F.lit(None).cast("long").alias("seq"), "resident_id", F.lit(True).alias("resident_ok"),
        *[F.lit(None).cast("string").alias(f) for f in fields[1:]], "shift_id", "unit_id", "weekday", "period")
    folded = settle(fold_in_order(stored.unionByName(chained), "resident_id", ["kind", "seq"], _move_step,
                                  _MOVE_SCHEMA))
    rejected = req.where(F.col("static").isNotNull()).select(
        "seq", F.lit("rejected").alias("status"), F.col("static").alias("rule"), F.lit(0).alias("moved"))
    outcomes = folded.where(F.col("status") != "shift").select("seq", "status", "rule", "moved").unionByName(rejected)
    last_move = (folded.where(F.col("status") == "shift").groupBy("shift_id")
                 .agg(F.max_by(F.struct("weekday", "period"), "seq").alias("to")))
    roster = (t.duty_shift.join(last_move, "shift_id", "left")
              .select("shift_id", "unit_id", F.coalesce("to.weekday", "weekday").alias("weekday"),
                      F.coalesce("to.period", "period").alias("period"), "resident_id", "preceptor_id", "version"))
    return Applied(outcomes, {"duty_shift": roster})
