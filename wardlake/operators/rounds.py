"""Changes of staff and care units, whose national ids, licences and names must stay unique.

Requests that want the same value are decided in order, all others at once; see
:mod:`wardlake.operators.contested`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions import requests as rq
from wardlake.functions.ids import dense_rank_after, high_water
from wardlake.operators.apply import RUN_DATE, Applied, _as_bool, flag_in
from wardlake.operators.contested import settle_first_claims, settle_unique_changes
from wardlake.schema import DEGREES, RESIDENCY_YEARS, UNIT_KINDS
from wardlake.functions.materialize import settle
from wardlake.sources.tables import HospitalTables

_NATIONAL_ID = r"\A[0-9]{11}\z"


# --------------------------------------------------------------------------- registration

def _staff_static(as_of: dt.date) -> Column:
    role = F.col("role")
    role_field_missing = ((role == "resident") & rq.missing("residency_year")) | \
                         ((role == "preceptor") & rq.missing("degree"))
    return rq.first_rule(
        ("bad_json", ~rq.body_ok()),
        ("missing_field", rq.any_missing("name", "national_id", "birth_date", "phone", "role", "license_no",
                                         "hired_on", "specialty") | role_field_missing),
        ("bad_role", ~role.isin("resident", "preceptor")),
        ("bad_national_id", ~F.col("national_id").rlike(_NATIONAL_ID)),
        ("bad_date", F.col("birth_date").isNull() | (F.col("birth_date") > F.lit(as_of))
         | F.col("hired_on").isNull() | (F.col("hired_on") > F.lit(as_of))),
        ("blank_name", rq.trimmed_blank(F.col("name"))),
        ("blank_specialty", rq.trimmed_blank(F.col("specialty"))),
        ("bad_residency_year", (role == "resident") & ~F.col("residency_year").isin(*RESIDENCY_YEARS)),
        ("bad_degree", (role == "preceptor") & ~F.col("degree").isin(*DEGREES)))


def register_staff(t: HospitalTables, api_request: DataFrame, as_of: dt.date = RUN_DATE) -> Applied:
    """Create person and professional rows; national id and licence must both be new.

    A rejected request reserves neither key.
    """
    req = rq.requests_of(api_request, "register_staff").select(
        "seq", rq.BODY, *[rq.raw(f).alias(f) for f in ["name", "national_id", "phone", "role", "license_no",
                                                        "specialty", "residency_year", "degree", "address"]],
        rq.raw("is_flamengo").alias("flag"), rq.date_field("birth_date").alias("birth_date"),
        rq.date_field("hired_on").alias("hired_on"))
    req = req.withColumn("static", _staff_static(as_of))
    req = flag_in(req, "national_id", t.person, "national_id", "nid_held")
    req = flag_in(req, "license_no", t.professional, "license_no", "lic_held")
    free = req.where(F.col("static").isNull() & ~F.col("nid_held") & ~F.col("lic_held")).select("seq", "national_id", "license_no")
    settled = settle_first_claims(free, {"national_id": "duplicate_national_id", "license_no": "duplicate_license"})
    taken = (free.join(settled.where("rule is null"), "seq", "left_semi")
             .select("national_id", F.col("seq").alias("taken_at"), F.lit(True).alias("nid_taken")))
    req = (req.join(settled.withColumnRenamed("rule", "dyn_rule"), "seq", "left").join(taken, "national_id", "left"))
    nid_held = F.col("nid_held") | (F.col("lic_held") & F.col("nid_taken") & (F.col("taken_at") < F.col("seq")))
    rule = F.coalesce(F.col("static"), F.when(nid_held, F.lit("duplicate_national_id")),
                      F.when(F.col("lic_held"), F.lit("duplicate_license")), F.col("dyn_rule"))
    req = req.withColumn("rule", rule)
    ids = dense_rank_after(req.where(F.col("rule").isNull()).select("seq"), "seq",
                           high_water(t.person, "person_id"), "new_id")
    req = settle(req.join(ids, "seq", "left"))
    created = req.where(F.col("rule").isNull())
    people = created.select(F.col("new_id").alias("person_id"), "name", "national_id", "birth_date",
                            F.coalesce(_as_bool(F.col("flag")), F.lit(False)).alias("is_flamengo"), "phone",
                            F.when(F.col("address") != "", F.col("address")).alias("address"))
    staff = created.select(F.col("new_id").alias("person_id"), "license_no", "hired_on", "specialty",
                           F.when(F.col("role") == "resident", F.col("residency_year")).alias("residency_year"),
                           F.when(F.col("role") == "preceptor", F.col("degree")).alias("degree"))
    outcomes = req.select("seq", F.when(F.col("rule").isNull(), F.lit("created")).otherwise(F.lit("rejected"))
                          .alias("status"), "rule", F.col("new_id").alias("id"))
    return Applied(outcomes, appends={"person": people, "professional": staff})


# --------------------------------------------------------------------------- staff updates

_PATCHABLE = ["phone", "address", "license_no", "specialty", "residency_year", "degree"]


def patch_staff(t: HospitalTables, api_request: DataFrame) -> Applied:
    """Apply partial updates to residents and preceptors, keeping licences unique at every step.

    A role that an applied update gives counts for the person's later requests.
    """
    req = rq.requests_of(api_request, "patch_staff").select(
        "seq", rq.BODY, rq.raw("role").alias("role"), rq.raw("person_id").alias("pid_text"),
        rq.long_field("person_id").alias("person_id"),
        F.from_json(rq.raw("changes"), "map<string,string>").alias("changes"))
    def change(key: str) -> Column:
        return F.try_element_at(F.col("changes"), F.lit(key))

    def roles(year: Column, degree: Column) -> Column:
        return F.array_compact(F.array(F.when(year.isNotNull(), F.lit("resident")), F.when(degree.isNotNull(), F.lit("preceptor"))))

    unreadable = rq.first_rule(("bad_json", ~rq.body_ok()), ("missing_field", rq.missing("role") | F.col("pid_text").isNull()))
    flaw = rq.first_rule(
        ("not_found", F.col("person_id").isNull() | ~F.col("role").isin("resident", "preceptor")),
        ("cleared_required", (change("phone") == "") | (change("license_no") == "") | (change("specialty") == "")),
        ("bad_residency_year", change("residency_year").isNotNull() & ~change("residency_year").isin(*RESIDENCY_YEARS)),
        ("bad_degree", change("degree").isNotNull() & ~change("degree").isin(*DEGREES)))
    req = req.withColumn("unreadable", unreadable)
    pending = req.where("unreadable is null").select(
        "seq", F.col("person_id").alias("owner"), change("license_no").alias("value"), F.col("role").alias("needs"),
        roles(change("residency_year"), change("degree")).alias("grants"), flaw.alias("flaw"))
    stored = t.professional.select(F.col("person_id").alias("owner"), F.col("license_no").alias("value"),
                                   roles(F.col("residency_year"), F.col("degree")).alias("grants"))
    settled = settle_unique_changes(pending, stored, "duplicate_license")
    req = settle(req.join(settled, "seq", "left").withColumn("rule", F.coalesce("unreadable", "rule")))
    outcomes = req.select("seq", F.when(F.col("rule").isNull(), F.lit("updated")).otherwise(F.lit("rejected"))
                          .alias("status"), "rule")
    return Applied(outcomes, _patched_staff_tables(t, req.where(F.col("rule").isNull())))


def _patched_staff_tables(t: HospitalTables, applied: DataFrame) -> dict[str, DataFrame]:
    """person and professional with each field set to its last applied value ("" clears address)."""
    def last(key: str) -> Column:
        given = F.try_element_at(F.col("changes"), F.lit(key))
        return F.max_by(given, F.when(given.isNotNull(), F.col("seq")))

    latest = applied.groupBy("person_id").agg(*[last(k).alias(f"n_{k}") for k in _PATCHABLE])
    person = (t.person.join(latest.select("person_id", "n_phone", "n_address"), "person_id", "left")
              .withColumn("phone", F.coalesce("n_phone", "phone"))
              .withColumn("address", F.when(F.col("n_address") == "", F.lit(None))
                          .otherwise(F.coalesce("n_address", "address")))
              .drop("n_phone", "n_address"))
    prof_cols = ["license_no", "specialty", "residency_year", "degree"]
    professional = t.professional.join(latest.select("person_id", *[f"n_{c}" for c in prof_cols]), "person_id", "left")
    for c in prof_cols:
        professional = professional.withColumn(c, F.coalesce(f"n_{c}", c)).drop(f"n_{c}")
    return {"person": person, "professional": professional}


# --------------------------------------------------------------------------- unique values that change

def update_units(t: HospitalTables, api_request: DataFrame) -> Applied:
    """Overwrite name, kind and beds of existing units (never insert); names stay unique."""
    req = rq.requests_of(api_request, "update_unit").select(
        "seq", rq.BODY, rq.long_field("unit_id").alias("unit_id"), rq.raw("name").alias("name"),
        rq.raw("kind").alias("kind"), rq.int_field("beds").alias("beds"))
    req = flag_in(req, "unit_id", t.units, "unit_id", "found")
    static = rq.first_rule(
        ("bad_json", ~rq.body_ok()),
        ("missing_field", rq.any_missing("unit_id", "name", "kind", "beds")),
        ("bad_value", rq.bad(F.col("unit_id"), "unit_id") | rq.bad(F.col("beds"), "beds")),
        ("not_found", ~F.col("found")),
        ("blank_name", rq.trimmed_blank(F.col("name"))),
        ("bad_kind", ~F.col("kind").isin(*UNIT_KINDS)),
        ("negative_beds", F.col("beds") < 0))
    req = req.withColumn("static", static)
    no_roles = F.array().cast("array<string>").alias("grants")
    pending = req.where("static is null").select("seq", F.col("unit_id").alias("owner"), F.col("name").alias("value"),
                                                 F.lit(None).cast("string").alias("needs"), no_roles, F.lit(None).cast("string").alias("flaw"))
    stored = t.units.select(F.col("unit_id").alias("owner"), F.col("name").alias("value"), no_roles)
    settled = settle_unique_changes(pending, stored, "duplicate_name")
    req = settle(req.join(settled, "seq", "left").withColumn("rule", F.coalesce("static", "rule")))
    last = (req.where(F.col("rule").isNull()).groupBy("unit_id")
            .agg(F.max_by(F.struct("name", "kind", "beds"), "seq").alias("new")))
    units = (t.units.join(last, "unit_id", "left")
             .select("unit_id", F.coalesce("new.name", "name").alias("name"),
                     F.coalesce("new.kind", "kind").alias("kind"), F.coalesce("new.beds", "beds").alias("beds")))
    outcomes = req.select("seq", F.when(F.col("rule").isNull(), F.lit("updated")).otherwise(F.lit("rejected"))
                          .alias("status"), "rule", F.col("unit_id").alias("id"))
    return Applied(outcomes, {"care_unit": units})
