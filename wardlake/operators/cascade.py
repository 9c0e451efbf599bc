"""Deletes and key changes that follow the foreign-key graph.

Deleting a row also deletes its cascading children (a person's patient and
professional rows, a patient's stays, a professional's or unit's shifts, an
encounter's procedure lines). The delete is refused (``restricted``) while a
restricting child still exists: encounters of a patient, resident, preceptor or
unit, stays in a unit, procedure lines of a procedure, patients listing an allergy.

Rows only ever disappear, so the outcome of every delete follows from one number per row: the ``seq`` of the
request that removes it. A row with restricting children goes with its first request after the last child
has gone. Children are settled before their parents, table by table, so the number of steps is fixed, however
many requests name the same row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions import requests as rq
from wardlake.functions.materialize import settle
from wardlake.operators.apply import MOST_SENT, Applied, requested_rows
from wardlake.operators.contested import settle_moves
from wardlake.sources.tables import HospitalTables

#: Tables a request may address, with their single-column key.
KEYS = {"person": "person_id", "patient": "patient_id", "professional": "person_id", "allergy": "allergy_id",
        "care_unit": "unit_id", "med_procedure": "procedure_id", "encounter": "encounter_id",
        "duty_shift": "shift_id", "admission": "admission_id"}
#: Stands for the request that removes a row which stays.
NEVER = (1 << 63) - 1


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _delete_requests(api_request: DataFrame) -> DataFrame:
    req = rq.requests_of(api_request, "delete_row").select(
        "seq", rq.BODY, rq.raw("table").alias("table"), rq.long_field("key").alias("key"))
    rule = rq.first_rule(("bad_json", ~rq.body_ok()), ("missing_field", rq.any_missing("table", "key")),
                         ("bad_value", rq.bad(F.col("key"), "key")),
                         ("bad_table", ~F.col("table").isin(*KEYS)))
    return req.withColumn("static", rule).drop(rq.BODY)


def _sent(df: DataFrame) -> DataFrame:
    """A settled table of keys, marked to be sent to all tasks unless it is very long."""
    return F.broadcast(df) if df.count() <= MOST_SENT else df


def _undisturbed(roots: DataFrame) -> DataFrame:
    """``table, key, removed``: the first delete of each row that no other row can restrict."""
    return (roots.where(F.col("table").isin("encounter", "admission", "duty_shift"))
            .groupBy("table", "key").agg(F.min("seq").alias("removed")))


def _earliest(*removals: DataFrame) -> DataFrame:
    """``key, removed``: the first request that removes each row."""
    return settle(_union(list(removals)).groupBy("key").agg(F.min("removed").alias("removed")))


def _emptied(children: DataFrame, child: str, parent: str, removed: DataFrame, asked: DataFrame) -> DataFrame:
    """``key, emptied``: the request that removes the last child of each asked parent; ``NEVER`` if one stays."""
    return (children.select(F.col(parent).alias("key"), F.col(child).alias("child")).join(asked, "key", "left_semi")
            .join(_sent(removed).withColumnRenamed("key", "child"), "child", "left")
            .groupBy("key").agg(F.max(F.coalesce("removed", F.lit(NEVER))).alias("emptied")))


def _first_allowed(requests: DataFrame, *guards: DataFrame) -> DataFrame:
    """``key, removed``: each row's first request that comes after all its restricting children are gone."""
    free = _union(list(guards)).groupBy("key").agg(F.max("emptied").alias("emptied"))
    return (requests.join(free, "key", "left").where(F.col("emptied").isNull() | (F.col("seq") > F.col("emptied")))
            .groupBy("key").agg(F.min("seq").alias("removed")))


def _removals(t: HospitalTables, roots: DataFrame) -> dict[str, DataFrame]:
    """For each table, ``key, removed``: the rows that go and the ``seq`` of the request that removes them.

    ``roots`` are the requests for stored rows. No table restricts or cascades to one before it in this order.
    """
    on = {name: roots.where(F.col("table") == name).select("seq", "key") for name in KEYS}
    asked = {name: _sent(settle(frame.select("key").distinct())) for name, frame in on.items()}
    free = _undisturbed(roots)
    own = {name: free.where(F.col("table") == name).select("key", "removed") for name in ("encounter", "admission", "duty_shift")}

    def follow(children: DataFrame, child: str, parent: str, removed: DataFrame) -> DataFrame:
        return (children.select(F.col(child).alias("child"), F.col(parent).alias("key")).join(_sent(removed), "key")
                .select(F.col("child").alias("key"), "removed"))

    gone = {"encounter": _earliest(own["encounter"])}
    encounters = t.encounter.where(F.col("encounter_id").isNotNull())

    def without_encounters(column: str, keys: DataFrame) -> DataFrame:
        return _emptied(encounters, "encounter_id", column, gone["encounter"], keys)

    gone["med_procedure"] = _earliest(_first_allowed(on["med_procedure"], _emptied(
        t.performed, "encounter_id", "procedure_id", gone["encounter"], asked["med_procedure"])))
    people = _sent(settle(_union([on[name].select("key") for name in ("person", "patient", "professional")]).distinct()))
    patients = t.patient.select(F.col("patient_id").alias("key"))
    staff = t.professional.select(F.col("person_id").alias("key"))
    treated = settle(without_encounters("patient_id", people).join(patients, "key", "left_semi"))
    working = settle(without_encounters("resident_id", people).unionByName(without_encounters("preceptor_id", people))
                     .join(staff, "key", "left_semi"))
    gone["person"] = _earliest(_first_allowed(on["person"], treated, working))
    gone["patient"] = _earliest(_first_allowed(on["patient"], treated), gone["person"].join(patients, "key", "left_semi"))
    gone["professional"] = _earliest(_first_allowed(on["professional"], working), gone["person"].join(staff, "key", "left_semi"))
    gone["admission"] = _earliest(own["admission"], follow(t.admission, "admission_id", "patient_id", gone["patient"]))
    gone["care_unit"] = _earliest(_first_allowed(
        on["care_unit"], without_encounters("unit_id", asked["care_unit"]),
        _emptied(t.admission, "admission_id", "unit_id", gone["admission"], asked["care_unit"])))
    gone["duty_shift"] = _earliest(own["duty_shift"], follow(t.duty_shift, "shift_id", "unit_id", gone["care_unit"]),
                                   *[follow(t.duty_shift, "shift_id", role, gone["professional"]) for role in ("resident_id", "preceptor_id")])
    allergic = t.patient.select("patient_id", F.explode("allergy_ids").alias("allergy_id"))
    gone["allergy"] = _earliest(_first_allowed(on["allergy"], _emptied(
        allergic, "patient_id", "allergy_id", gone["patient"], asked["allergy"])))
    return gone


def _existing_roots(t: HospitalTables) -> DataFrame:
    return _union([t.table(name).select(F.lit(name).alias("table"), F.col(key).alias("key"))
                   for name, key in KEYS.items()]).where(F.col("key").isNotNull()).distinct()


def _row_of_root() -> Column:
    return F.concat(F.col("table"), F.lit(":"), F.col("key").cast("string"))


def cascade_delete(t: HospitalTables, api_request: DataFrame) -> Applied:
    """Outcomes (deleted, restricted, not_found, rejected) of delete requests, in seq order."""
    req = settle(_delete_requests(api_request))
    roots = req.where(F.col("static").isNull()).select("seq", "table", "key")
    stored = _union([requested_rows(t.table(name).select(F.col(key).alias("key")), roots.where(F.col("table") == name), ["key"])
                     .distinct().withColumn("table", F.lit(name)) for name, key in KEYS.items()])
    roots = settle(roots.join(stored, ["table", "key"], "left_semi"))
    gone = _removals(t, roots)
    removed = _union([frame.withColumn("table", F.lit(name)) for name, frame in gone.items()])
    status = (F.when(F.col("removed") < F.col("seq"), "not_found").when(F.col("removed") == F.col("seq"), "deleted")
              .otherwise("restricted"))
    verdicts = roots.join(removed, ["table", "key"], "left").select("seq", status.alias("status"))
    outcomes = req.join(verdicts, "seq", "left").select(
        "seq", F.when(F.col("static").isNotNull(), "rejected").otherwise(F.coalesce("status", F.lit("not_found"))).alias("status"),
        F.col("static").alias("rule"))
    tables = {name: t.table(name).join(gone[name].select(F.col("key").alias(key)), key, "left_anti") for name, key in KEYS.items()}
    tables["performed"] = t.performed.join(gone["encounter"].select(F.col("key").alias("encounter_id")), "encounter_id", "left_anti")
    return Applied(settle(outcomes), tables)


# --------------------------------------------------------------------------- key changes

#: Columns that refer to each table's key (cascade on update), besides the key itself.
REFERENCES = {
    "person": [("patient", "patient_id"), ("professional", "person_id"), ("encounter", "patient_id"),
               ("encounter", "resident_id"), ("encounter", "preceptor_id"), ("duty_shift", "resident_id"),
               ("duty_shift", "preceptor_id"), ("admission", "patient_id")],
    "care_unit": [("encounter", "unit_id"), ("duty_shift", "unit_id"), ("admission", "unit_id")],
    "med_procedure": [("performed", "procedure_id")],
    "encounter": [("performed", "encounter_id")],
    "allergy": [],
    "duty_shift": [],
    "admission": [],
}


def cascade_rekey(t: HospitalTables, api_request: DataFrame) -> Applied:
    """Change keys and every column that refers to them; a taken new key is refused.

    Outcomes, as one at a time in seq order: rekeyed, not_found, key_taken, rejected. A chain of changes
    (a to b, then b to c) and a key freed by an earlier change count.
    """
    req = rq.requests_of(api_request, "rekey_row").select(
        "seq", rq.BODY, rq.raw("table").alias("table"), rq.long_field("old_id").alias("old_id"),
        rq.long_field("new_id").alias("new_id"))
    static = rq.first_rule(("bad_json", ~rq.body_ok()), ("missing_field", rq.any_missing("table", "old_id", "new_id")),
                           ("bad_value", rq.bad(F.col("old_id"), "old_id") | rq.bad(F.col("new_id"), "new_id")),
                           ("bad_table", ~F.col("table").isin(*REFERENCES)))
    req = settle(req.withColumn("static", static).drop(rq.BODY))
    moves = req.where(F.col("static").isNull()).select(
        "seq", *[F.concat_ws(":", "table", F.col(c).cast("string")).alias(name) for c, name in (("old_id", "old"), ("new_id", "new"))])
    asked = settle(moves.select(F.explode(F.array("old", "new")).alias("key")).distinct())
    stored = _existing_roots(t).where(F.col("table").isin(*REFERENCES)).select(_row_of_root().alias("key"))
    settled = settle_moves(moves, requested_rows(stored, asked, ["key"]))
    outcomes = (req.join(settled.where("seq is not null").select("seq", "status"), "seq", "left")
                .select("seq", F.coalesce(F.when(F.col("static").isNotNull(), F.lit("rejected")), F.col("status"))
                        .alias("status"), F.col("static").alias("rule")))
    final = settled.where("original is not null").select(
        F.split_part("original", F.lit(":"), F.lit(1)).alias("table"),
        *[F.split_part(c, F.lit(":"), F.lit(2)).cast("long").alias(c) for c in ("original", "final")])
    return Applied(outcomes, _rekeyed_tables(t, final))


def _rekeyed_tables(t: HospitalTables, final: DataFrame) -> dict[str, DataFrame]:
    """All tables after the keys ``table, original`` became ``final``."""
    out: dict[str, DataFrame] = {}

    def remap(df: DataFrame, table: str, col: str) -> DataFrame:
        m = final.where(F.col("table") == table).select(F.col("original").alias(col), F.col("final").alias("__new"))
        return df.join(m, col, "left").withColumn(col, F.coalesce("__new", col)).drop("__new")

    for table, key in KEYS.items():
        if table in REFERENCES:
            out[table] = t.table(table)
    out["performed"] = t.performed
    for table in REFERENCES:
        key = KEYS[table]
        out[table] = remap(out[table], table, key)
        for child, col in REFERENCES[table]:
            out[child] = remap(out.get(child, t.table(child)), table, col)
    return out
