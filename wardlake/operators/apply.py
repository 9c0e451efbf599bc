"""Validated bulk changes: apply a table of write requests with one outcome per request.

The result equals applying the requests one at a time in ``seq`` order, as the
hospital application would, but it is computed with joins and keyed aggregates:

* a request's *static* rules (body, fields, references to tables the requests do
  not change) are plain column expressions;
* where requests compete for one key (a unit name, a procedure line, a patient's
  open stay, a roster slot), the first otherwise-valid request per key wins, which
  is a ``min(seq)`` per key joined back (skew-safe: partial aggregation, and the
  join side has one row per key);
* new surrogate keys are dense ranks above the table's high-water mark
  (:mod:`wardlake.functions.ids`).

Every operator returns an :class:`Applied` with the outcomes and the new tables
derived from the same verdicts, so a rejected request writes nothing anywhere.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions import requests as rq
from wardlake.functions.ids import dense_rank_after, high_water
from wardlake.functions.materialize import settle
from wardlake.operators.procedures import refresh_means
from wardlake.schema import BLOOD_TYPES, PERIODS, UNIT_KINDS, WEEKDAYS
from wardlake.sources.tables import HospitalTables

#: Clock and calendar used when a request leaves a time out.
RUN_TIME = dt.datetime(2027, 1, 9, 0, 0, 0)
RUN_DATE = dt.date(2027, 1, 9)
#: Keys, of at most two numbers each, that are sent to all tasks at once.
MOST_SENT = 2_000_000


@dataclass
class Applied:
    """Outcomes plus the changed tables: ``tables`` are whole new versions of tables,
    ``appends`` are new rows to add to a (large) table left otherwise unchanged."""
    outcomes: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    appends: dict[str, DataFrame] = field(default_factory=dict)


# --------------------------------------------------------------------------- helpers

def requested_rows(table: DataFrame, requests: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of a large table that some request names by ``keys``, found without shuffling the table.

    The keys of the requests go to every task as long as there are at most ``MOST_SENT`` of them;
    more are joined as usual. ``requests`` are read twice, so they should be settled.
    """
    wanted = requests.select(*keys).dropna()
    return table.join(F.broadcast(wanted) if wanted.count() <= MOST_SENT else wanted, keys, "left_semi")


def flag_in(df: DataFrame, col: str, ref: DataFrame, ref_col: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: the value of ``col`` occurs in ``ref[ref_col]``."""
    keys = ref.select(F.col(ref_col).alias("__k")).where(F.col("__k").isNotNull()).distinct() \
        .withColumn(flag, F.lit(True))
    return (df.join(keys, df[col] == keys["__k"], "left").drop("__k")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def first_wins(df: DataFrame, keys: list[str], valid: Column, held: DataFrame | None,
               out: str = "conflict") -> DataFrame:
    """Add boolean ``out``: a valid request loses because its key is already held or taken
    by an earlier valid request."""
    df = df.withColumn("__valid", F.coalesce(valid, F.lit(False)))
    if held is not None:
        not_null = F.lit(True)
        for k in keys:
            not_null = not_null & F.col(k).isNotNull()
        held_keys = held.select(*keys).where(not_null).distinct().withColumn("__held", F.lit(True))
        df = df.join(held_keys, keys, "left").withColumn("__held", F.coalesce(F.col("__held"), F.lit(False)))
    else:
        df = df.withColumn("__held", F.lit(False))
    winners = (df.where(F.col("__valid") & ~F.col("__held")).groupBy(*keys)
               .agg(F.min("seq").alias("__first")))
    df = df.join(winners, keys, "left")
    lost = F.col("__valid") & (F.col("__held") | (F.col("seq") != F.col("__first")))
    return df.withColumn(out, lost).drop("__valid", "__held", "__first")


def _outcome(df: DataFrame, ok_status: str, id_col: str | None = None) -> DataFrame:
    cols = ["seq", F.when(F.col("rule").isNull(), F.lit(ok_status)).otherwise(F.lit("rejected")).alias("status"),
            "rule"]
    if id_col:
        cols.append(F.col(id_col).alias("id"))
    return df.select(*cols)


def _with_new_ids(df: DataFrame, created: Column, table: DataFrame, key: str, out: str) -> DataFrame:
    """Dense ids above ``table[key]`` for the rows where ``created`` holds; NULL elsewhere."""
    winners = dense_rank_after(df.where(created).select("seq"), "seq", high_water(table, key), out)
    return df.join(winners, "seq", "left")


def _residents(t: HospitalTables) -> DataFrame:
    return t.professional.where(F.col("residency_year").isNotNull()).select("person_id")


def _preceptors(t: HospitalTables) -> DataFrame:
    return t.professional.where(F.col("degree").isNotNull()).select("person_id")


# --------------------------------------------------------------------------- units

def add_units(t: HospitalTables, api_request: DataFrame) -> Applied:
    """Insert care units with unique names; ids continue after the largest unit_id."""
    req = rq.requests_of(api_request, "add_unit").select(
        "seq", rq.BODY, rq.raw("name").alias("name"), rq.raw("kind").alias("kind"),
        rq.int_field("beds").alias("beds"))
    static = rq.first_rule(
        ("bad_json", ~rq.body_ok()),
        ("missing_field", rq.any_missing("name", "kind", "beds")),
        ("bad_value", rq.bad(F.col("beds"), "beds")),
        ("blank_name", rq.trimmed_blank(F.col("name"))),
        ("bad_kind", ~F.col("kind").isin(*UNIT_KINDS)),
        ("negative_beds", F.col("beds") < 0))
    req = req.withColumn("static", static)
    req = first_wins(req, ["name"], F.col("static").isNull(), t.units.select("name"))
    req = req.withColumn("rule", F.coalesce("static", F.when(F.col("conflict"), F.lit("duplicate_name"))))
    req = settle(_with_new_ids(req, F.col("rule").isNull(), t.units, "unit_id", "new_id"))
    new_units = req.where(F.col("rule").isNull()).select(
        F.col("new_id").alias("unit_id"), "name", "kind", "beds")
    return Applied(_outcome(req, "created", "new_id"), {"care_unit": t.units.unionByName(new_units)})


# --------------------------------------------------------------------------- procedure lines

def add_performed(t: HospitalTables, api_request: DataFrame, run_time: dt.datetime = RUN_TIME) -> Applied:
    """Add unbilled procedure lines; a pair already present (or created earlier) is a duplicate."""
    req = rq.requests_of(api_request, "add_performed").select(
        "seq", rq.BODY, rq.long_field("encounter_id").alias("encounter_id"),
        rq.long_field("procedure_id").alias("procedure_id"), rq.int_field("quantity").alias("quantity"),
        rq.int_field("actual_minutes").alias("actual_minutes"), rq.raw("note").alias("note"),
        rq.ts_field("started_at").alias("started_at"))
    req, pair = settle(req), ["encounter_id", "procedure_id"]
    req = flag_in(req, "encounter_id", requested_rows(t.encounter, req, pair[:1]), "encounter_id", "enc_ok")
    req = flag_in(req, "procedure_id", t.procedures, "procedure_id", "proc_ok")
    static = rq.first_rule(
        ("bad_json", ~rq.body_ok()),
        ("missing_field", rq.any_missing("encounter_id", "procedure_id", "quantity", "actual_minutes")),
        ("bad_value", rq.bad(F.col("encounter_id"), "encounter_id") | rq.bad(F.col("procedure_id"), "procedure_id")
         | rq.bad(F.col("quantity"), "quantity") | rq.bad(F.col("actual_minutes"), "actual_minutes")
         | rq.bad(F.col("started_at"), "started_at")),
        ("unknown_encounter", ~F.col("enc_ok")),
        ("unknown_procedure", ~F.col("proc_ok")),
        ("not_positive", (F.col("quantity") <= 0) | (F.col("actual_minutes") <= 0)))
    req = req.withColumn("static", static)
    req = first_wins(req, pair, F.col("static").isNull(), requested_rows(t.performed.select(*pair), req, pair))
    req = settle(req.withColumn("rule", F.coalesce("static", F.when(F.col("conflict"), F.lit("duplicate_line")))))
    new_lines = req.where(F.col("rule").isNull()).select(
        "encounter_id", "procedure_id", "quantity", "actual_minutes", "note", F.lit(False).alias("billed"),
        F.coalesce(F.col("started_at"), F.lit(run_time)).alias("started_at"))
    lines = t.performed.select("encounter_id", "procedure_id", "actual_minutes").unionByName(
        new_lines.select("encounter_id", "procedure_id", "actual_minutes"))
    catalog = refresh_means(t.procedures, lines.dropDuplicates(["encounter_id", "procedure_id"]), new_lines)
    return Applied(_outcome(req, "created"), {"med_procedure": catalog}, {"performed": new_lines})


def remove_unbilled(t: HospitalTables, api_request: DataFrame) -> Applied:
    """Delete lines unless billed: removed, blocked_billed, not_found, or rejected (bad body)."""
    req = rq.requests_of(api_request, "remove_performed").select(
        "seq", rq.BODY, rq.long_field("encounter_id").alias("encounter_id"),
        rq.long_field("procedure_id").alias("procedure_id"))
    req, pair = settle(req), ["encounter_id", "procedure_id"]
    valid = rq.body_ok() & F.col("encounter_id").isNotNull() & F.col("procedure_id").isNotNull()
    state = (requested_rows(t.performed, req, pair).groupBy(*pair)
             .agg(F.bool_or(F.col("billed") == F.lit(False)).alias("removable"))
             .withColumn("exists", F.lit(True)))
    req = req.withColumn("valid", valid).join(state, ["encounter_id", "procedure_id"], "left")
    first = (req.where("valid").groupBy("encounter_id", "procedure_id").agg(F.min("seq").alias("first")))
    req = req.join(first, ["encounter_id", "procedure_id"], "left")
    removable = F.coalesce(F.col("removable"), F.lit(False))
    status = (F.when(~F.col("valid"), F.lit("rejected"))
              .when(F.col("exists").isNull(), F.lit("not_found"))
              .when(removable & (F.col("seq") == F.col("first")), F.lit("removed"))
              .when(removable, F.lit("not_found"))
              .otherwise(F.lit("blocked_billed")))
    req = settle(req.withColumn("status", status))
    removed = req.where(F.col("status") == "removed").select("encounter_id", "procedure_id")
    removed = F.broadcast(removed) if removed.count() <= MOST_SENT else removed
    return Applied(req.select("seq", "status"), {"performed": t.performed.join(removed, pair, "left_anti")})


# --------------------------------------------------------------------------- stays

def admit_patients(t: HospitalTables, api_request: DataFrame) -> Applied:
    """Open stays; a patient with any open stay (or one opened earlier) is already admitted."""
    req = rq.requests_of(api_request, "admit_patient").select(
        "seq", rq.BODY, rq.long_field("patient_id").alias("patient_id"),
        rq.long_field("unit_id").alias("unit_id"), rq.ts_field("admitted_at").alias("admitted_at"))
    req = flag_in(req, "patient_id", t.patient, "patient_id", "patient_ok")
    req = flag_in(req, "unit_id", t.units, "unit_id", "unit_ok")
    static = rq.first_rule(
        ("bad_json", ~rq.body_ok()),
        ("missing_field", rq.any_missing("patient_id", "unit_id", "admitted_at")),
        ("bad_value", rq.bad(F.col("patient_id"), "patient_id") | rq.bad(F.col("unit_id"), "unit_id")
         | rq.bad(F.col("admitted_at"), "admitted_at")),
        ("unknown_patient", ~F.col("patient_ok")),
        ("unknown_unit", ~F.col("unit_ok")))
    req = req.withColumn("static", static)
    open_stays = t.admission.where(F.col("discharged_at").isNull()).select("patient_id")
    req = first_wins(req, ["patient_id"], F.col("static").isNull(), open_stays)
    req = req.withColumn("rule", F.coalesce("static", F.when(F.col("conflict"), F.lit("already_admitted"))))
    req = settle(_with_new_ids(req, F.col("rule").isNull(), t.admission, "admission_id", "new_id"))
    new_stays = req.where(F.col("rule").isNull()).select(
        F.col("new_id").alias("admission_id"), "patient_id", "unit_id", "admitted_at",
        F.lit(None).cast("timestamp_ntz").alias("discharged_at"))
    return Applied(_outcome(req, "created", "new_id"), appends={"admission": new_stays})


def discharge_patients(t: HospitalTables, api_request: DataFrame, run_time: dt.datetime = RUN_TIME) -> Applied:
    """Close open stays. Per stay, the first request not earlier than the entry closes it;
    requests before it are backdated, requests after it find the stay closed."""
    req = rq.requests_of(api_request, "discharge_patient").select(
        "seq", rq.BODY, rq.long_field("admission_id").alias("admission_id"),
        rq.ts_field("discharged_at").alias("at_given"))
    stays = t.admission.select("admission_id", "admitted_at", F.col("discharged_at").alias("closed_at"),
                               F.lit(True).alias("found"))
    req = (req.join(stays, "admission_id", "left")
           .withColumn("at", F.coalesce(F.col("at_given"), F.lit(run_time))))
    static = rq.first_rule(
        ("bad_json", ~rq.body_ok()),
        ("missing_field", rq.missing("admission_id")),
        ("bad_value", rq.bad(F.col("admission_id"), "admission_id") | rq.bad(F.col("at_given"), "discharged_at")),
        ("not_found", F.col("found").isNull()))
    req = req.withColumn("static", static)
    closer = (req.where(F.col("static").isNull() & F.col("closed_at").isNull()
                        & (F.col("at") >= F.col("admitted_at")))
              .groupBy("admission_id").agg(F.min("seq").alias("closer")))
    req = req.join(closer, "admission_id", "left")
    rule = F.coalesce(F.col("static"), rq.first_rule(
        ("already_closed", F.col("closed_at").isNotNull() | (F.col("seq") > F.col("closer"))),
        ("exit_before_entry", F.col("at") < F.col("admitted_at"))))
    req = settle(req.withColumn("rule", rule))
    closing = req.where(F.col("rule").isNull()).select("admission_id", F.col("at").alias("new_exit"))
    admission = (t.admission.join(closing, "admission_id", "left")
                 .withColumn("discharged_at", F.coalesce(F.col("new_exit"), F.col("discharged_at")))
                 .drop("new_exit"))
    return Applied(_outcome(req, "discharged", "admission_id"), {"admission": admission})


# --------------------------------------------------------------------------- roster

def _shift_requests(t: HospitalTables, api_request: DataFrame, op: str) -> DataFrame:
    req = rq.requests_of(api_request, op).select(
        "seq", rq.BODY, rq.long_field("unit_id").alias("unit_id"), rq.raw("weekday").alias("weekday"),
        rq.raw("period").alias("period"), rq.long_field("resident_id").alias("resident_id"),
        rq.long_field("preceptor_id").alias("preceptor_id"))
    req = flag_in(req, "unit_id", t.units, "unit_id", "unit_ok")
    req = flag_in(req, "resident_id", _residents(t), "person_id", "resident_ok")
    req = flag_in(req, "preceptor_id", _preceptors(t), "person_id", "preceptor_ok")
    parse = rq.first_rule(
        ("bad_json", ~rq.body_ok()),
        ("missing_field", rq.any_missing("unit_id", "weekday", "period", "resident_id", "preceptor_id")),
        ("bad_value", rq.bad(F.col("unit_id"), "unit_id") | rq.bad(F.col("resident_id"), "resident_id")
         | rq.bad(F.col("preceptor_id"), "preceptor_id")))
    check = rq.first_rule(
        ("bad_weekday", ~F.col("weekday").isin(*WEEKDAYS)),
        ("bad_period", ~F.col("period").isin(*PERIODS)),
        ("unknown_unit", ~F.col("unit_ok")),
        ("unknown_resident", ~F.col("resident_ok")),
        ("unknown_preceptor", ~F.col("preceptor_ok")))
    return req.withColumn("parse_rule", parse).withColumn("check_rule", check)


def _settle_slots(t: HospitalTables, req: DataFrame) -> DataFrame:
    """Resolve slot conflicts in seq order.

    A slot (resident, weekday, period) is created only while no unit holds it, so
    at most the first fully valid request of a free slot creates; afterwards its
    unit holds the slot. Existing roster rows hold their slots from the start.
    """
    slot = ["resident_id", "weekday", "period"]
    held = (t.duty_shift.groupBy(*slot)
            .agg(F.min("unit_id").alias("held_min"), F.max("unit_id").alias("held_max"),
                 F.min("shift_id").alias("holder_shift")))
    req = req.join(held, slot, "left")
    fully_valid = F.col("parse_rule").isNull() & F.col("check_rule").isNull() & F.col("held_min").isNull()
    winners = (req.where(fully_valid).groupBy(*slot)
               .agg(F.min_by(F.struct("seq", "unit_id"), F.col("seq")).alias("w")))
    req = req.join(winners, slot, "left")
    before_winner = F.col("w").isNull() | (F.col("seq") <= F.col("w.seq"))
    # units holding the slot when the request arrives
    holds = F.col("held_min").isNotNull() | ~before_winner
    lo = F.coalesce(F.col("held_min"), F.col("w.unit_id"))
    hi = F.coalesce(F.col("held_max"), F.col("w.unit_id"))
    other_unit = holds & ((lo != F.col("unit_id")) | (hi != F.col("unit_id")))
    same_unit = holds & ~other_unit
    rule = F.coalesce(
        F.col("parse_rule"),
        F.when(other_unit, F.lit("overlap")),
        F.when(F.col("check_rule").isin("bad_weekday", "bad_period"), F.col("check_rule")),
        F.when(same_unit, F.lit("duplicate")),
        F.col("check_rule"))
    return req.withColumn("rule", rule)


def add_shifts(t: HospitalTables, api_request: DataFrame, op: str = "add_shift") -> Applied:
    """Insert weekly shifts; the resident's slot held in another unit is an overlap, in the same unit a duplicate."""
    req = _settle_slots(t, _shift_requests(t, api_request, op))
    req = settle(_with_new_ids(req, F.col("rule").isNull(), t.duty_shift, "shift_id", "new_id"))
    new_shifts = req.where(F.col("rule").isNull()).select(
        F.col("new_id").alias("shift_id"), "unit_id", "weekday", "period", "resident_id", "preceptor_id",
        F.lit(1).alias("version"))
    return Applied(_outcome(req, "created", "new_id"), appends={"duty_shift": new_shifts})


def claim_shifts(t: HospitalTables, api_request: DataFrame) -> Applied:
    """Idempotent claims: a repeat of a held slot is declined (not an error) with the holder's id."""
    req = _settle_slots(t, _shift_requests(t, api_request, "claim_shift"))
    req = settle(_with_new_ids(req, F.col("rule").isNull(), t.duty_shift, "shift_id", "new_id"))
    slot = ["resident_id", "weekday", "period"]
    winner_ids = req.where(F.col("rule").isNull()).select(*slot, F.col("new_id").alias("winner_id"))
    req = req.join(winner_ids, slot, "left")
    declined = F.col("rule") == "duplicate"
    outcomes = req.select(
        "seq",
        F.when(F.col("rule").isNull(), F.lit("created")).when(declined, F.lit("declined"))
        .otherwise(F.lit("rejected")).alias("status"),
        F.when(declined, F.lit(None).cast("string")).otherwise(F.col("rule")).alias("rule"),
        F.when(F.col("rule").isNull(), F.col("new_id"))
        .when(declined, F.coalesce(F.col("holder_shift"), F.col("winner_id"))).alias("id"))
    new_shifts = req.where(F.col("rule").isNull()).select(
        F.col("new_id").alias("shift_id"), "unit_id", "weekday", "period", "resident_id", "preceptor_id",
        F.lit(1).alias("version"))
    return Applied(outcomes, appends={"duty_shift": new_shifts})


# --------------------------------------------------------------------------- people

_NATIONAL_ID = r"\A[0-9]{11}\z"


def clean_names(names: Column) -> Column:
    """Allergy names as sent: trimmed of white space, blanks dropped, repeats removed (case-sensitive)."""
    trimmed = F.transform(names, lambda n: F.regexp_replace(n, r"^\s+|\s+$", ""))
    return F.array_distinct(F.filter(trimmed, lambda n: n.isNotNull() & (n != "")))


def allergy_lists(t: HospitalTables, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Resolve cleaned allergy-name lists to ids, adding unseen names to the dictionary.

    ``requests`` has (seq, patient_id, names). Returns (links, allergy) where links
    has (seq, patient_id, allergy_ids) and allergy is the extended dictionary. New
    names get ids above the largest allergy_id in order of first use (seq, name).
    """
    named = requests.select("seq", "patient_id", F.posexplode("names").alias("pos", "name"))
    known = t.allergy.select("allergy_id", "name")
    unseen = (named.join(known, "name", "left_anti").groupBy("name")
              .agg(F.min(F.struct("seq", "pos")).alias("first_use")))
    ranked = _rank_new_names(unseen, known)
    dictionary = known.unionByName(ranked.select("allergy_id", "name"))
    first_id = dictionary.groupBy("name").agg(F.min("allergy_id").alias("allergy_id"))
    links = (named.join(first_id, "name")
             .groupBy("seq", "patient_id")
             .agg(F.array_sort(F.collect_list(F.struct("pos", "allergy_id"))).alias("ids"))
             .select("seq", "patient_id", F.transform("ids", lambda x: x["allergy_id"]).alias("allergy_ids")))
    return links, dictionary


def _rank_new_names(unseen: DataFrame, known: DataFrame) -> DataFrame:
    """Dense ids for unseen names in order of first use (request seq, then list position)."""
    order = unseen.select("name", F.col("first_use.seq").alias("first_seq"), F.col("first_use.pos").alias("first_pos"))
    return dense_rank_after(order, "first_seq", high_water(known, "allergy_id"), "allergy_id",
                            then_by=["first_pos"]).select("name", "allergy_id")


def _as_bool(text: Column) -> Column:
    t = F.lower(F.trim(text))
    return F.when(t.isin("true", "1"), F.lit(True)).when(t.isin("false", "0"), F.lit(False))


def register_patients(t: HospitalTables, api_request: DataFrame, as_of: dt.date = RUN_DATE) -> Applied:
    """Create person and patient rows for valid registrations with a new national id."""
    req = rq.requests_of(api_request, "register_patient").select(
        "seq", rq.BODY, rq.raw("name").alias("name"), rq.raw("national_id").alias("national_id"),
        rq.date_field("birth_date").alias("birth_date"), rq.raw("phone").alias("phone"),
        rq.raw("blood_type").alias("blood_type"), rq.raw("address").alias("address"),
        rq.raw("insurance_no").alias("insurance_no"), rq.raw("is_flamengo").alias("flag"),
        rq.string_list("allergies").alias("names"))
    static = rq.first_rule(
        ("bad_json", ~rq.body_ok()),
        ("missing_field", rq.any_missing("name", "national_id", "birth_date", "phone", "blood_type")),
        ("bad_national_id", ~F.col("national_id").rlike(_NATIONAL_ID)),
        ("bad_date", F.col("birth_date").isNull() | (F.col("birth_date") > F.lit(as_of))),
        ("blank_name", rq.trimmed_blank(F.col("name"))),
        ("bad_blood_type", ~F.col("blood_type").isin(*BLOOD_TYPES)))
    req = req.withColumn("static", static)
    req = first_wins(req, ["national_id"], F.col("static").isNull(), t.person.select("national_id"))
    req = req.withColumn("rule", F.coalesce("static", F.when(F.col("conflict"), F.lit("duplicate_national_id"))))
    req = settle(_with_new_ids(req, F.col("rule").isNull(), t.person, "person_id", "new_id"))
    created = req.where(F.col("rule").isNull())
    people = created.select(F.col("new_id").alias("person_id"), "name", "national_id", "birth_date",
                            F.coalesce(_as_bool(F.col("flag")), F.lit(False)).alias("is_flamengo"), "phone",
                            F.when(F.col("address") != "", F.col("address")).alias("address"))
    names = created.select("seq", F.col("new_id").alias("patient_id"),
                           clean_names(F.coalesce("names", F.array().cast("array<string>"))).alias("names"))
    links, dictionary = allergy_lists(t, names)
    patients = (created.select("seq", F.col("new_id").alias("patient_id"),
                               F.when(F.col("insurance_no") != "", F.col("insurance_no")).alias("insurance_no"),
                               "blood_type")
                .join(links.drop("patient_id"), "seq", "left")
                .select("patient_id", "insurance_no", "blood_type",
                        F.coalesce("allergy_ids", F.array().cast("array<bigint>")).alias("allergy_ids")))
    return Applied(_outcome(req, "created", "new_id"), {"allergy": dictionary},
                   {"person": people, "patient": patients})


def patch_patients(t: HospitalTables, api_request: DataFrame) -> Applied:
    """Partial patient updates; per field, the last applied value wins; "" clears address or insurance."""
    req = rq.requests_of(api_request, "patch_patient").select(
        "seq", rq.BODY, rq.raw("patient_id").alias("pid_text"), rq.long_field("patient_id").alias("patient_id"),
        F.from_json(rq.raw("changes"), "map<string,string>").alias("changes"),
        rq.string_list("allergies").alias("names"))
    req = flag_in(req, "patient_id", t.patient, "patient_id", "found")
    blood = F.try_element_at(F.col("changes"), F.lit("blood_type"))
    rule = rq.first_rule(
        ("bad_json", ~rq.body_ok()),
        ("missing_field", F.col("pid_text").isNull()),
        ("not_found", ~F.col("found")),
        ("bad_blood_type", blood.isNotNull() & ~blood.isin(*BLOOD_TYPES)))
    req = settle(req.withColumn("rule", rule))
    applied = req.where(F.col("rule").isNull())

    def last_value(key: str) -> Column:
        has = F.map_contains_key(F.col("changes"), F.lit(key)) & \
            F.try_element_at(F.col("changes"), F.lit(key)).isNotNull()
        return F.max_by(F.struct(F.lit(True).alias("set"),
                                 F.try_element_at(F.col("changes"), F.lit(key)).alias("v")),
                        F.when(has, F.col("seq")))

    latest = applied.where(F.col("changes").isNotNull()).groupBy("patient_id").agg(
        last_value("address").alias("address"), last_value("insurance_no").alias("insurance_no"),
        last_value("blood_type").alias("blood_type"))

    def patched(col: str, new: str, clears: bool) -> Column:
        value = F.col(f"{new}.v")
        if clears:
            value = F.when(value == "", F.lit(None)).otherwise(value)
        return F.when(F.col(f"{new}.set") == F.lit(True), value).otherwise(F.col(col))

    lists = _latest_lists(applied)
    links, dictionary = allergy_lists(t, lists)
    patient = (t.patient.join(latest.select("patient_id", F.col("insurance_no").alias("n_ins"),
                                            F.col("blood_type").alias("n_blood")), "patient_id", "left")
               .join(lists.select("patient_id", F.lit(True).alias("replaced")), "patient_id", "left")
               .join(links.select("patient_id", F.col("allergy_ids").alias("n_ids")), "patient_id", "left")
               .select("patient_id", patched("insurance_no", "n_ins", True).alias("insurance_no"),
                       patched("blood_type", "n_blood", False).alias("blood_type"),
                       F.when(F.col("replaced") == F.lit(True),
                              F.coalesce("n_ids", F.array().cast("array<bigint>"))).otherwise(F.col("allergy_ids"))
                       .alias("allergy_ids")))
    person = (t.person.join(latest.select(F.col("patient_id").alias("person_id"), F.col("address").alias("n_addr")),
                            "person_id", "left")
              .withColumn("address", patched("address", "n_addr", True)).drop("n_addr"))
    replaced = (lists.select("patient_id").join(links.select("patient_id", "allergy_ids"), "patient_id", "left")
                .select("patient_id", F.coalesce("allergy_ids", F.array().cast("array<bigint>")).alias("allergy_ids")))
    return Applied(_outcome(req, "updated"), {"patient": patient, "person": person, "allergy": dictionary,
                                              "allergy_sets": replaced})


def _latest_lists(requests: DataFrame) -> DataFrame:
    """(seq, patient_id, names): each patient's last given allergy list, cleaned."""
    return (requests.where(F.col("names").isNotNull()).groupBy("patient_id")
            .agg(F.max_by("names", "seq").alias("names"), F.max("seq").alias("seq"))
            .select("seq", "patient_id", clean_names(F.col("names")).alias("names")))


def sync_allergies(t: HospitalTables, api_request: DataFrame) -> Applied:
    """Replace the allergy sets of patients whose patch requests carry a list.

    Returns one row per name of a patient's last list, with ``is_new`` for names that the dictionary
    lacked; those join it with new ids. An empty list clears the set and gives no row.
    """
    req = rq.requests_of(api_request, "patch_patient").where(rq.body_ok()).select(
        "seq", rq.long_field("patient_id").alias("patient_id"), rq.string_list("allergies").alias("names"))
    lists = settle(_latest_lists(req.join(t.patient.select("patient_id").distinct(), "patient_id", "left_semi")))
    links, dictionary = allergy_lists(t, lists)
    known = t.allergy.select("name").distinct().withColumn("known", F.lit(True))
    named = (lists.select("patient_id", F.explode("names").alias("name")).join(known, "name", "left")
             .select("patient_id", "name", F.col("known").isNull().alias("is_new")))
    sets = lists.select("patient_id").join(links.select("patient_id", F.col("allergy_ids").alias("new_ids")), "patient_id", "left")
    patient = (t.patient.join(sets.withColumn("replaced", F.lit(True)), "patient_id", "left")
               .withColumn("allergy_ids", F.when(F.col("replaced"), F.coalesce("new_ids", F.array().cast("array<bigint>")))
                           .otherwise(F.col("allergy_ids"))).drop("new_ids", "replaced"))
    return Applied(named, {"allergy": dictionary, "patient": patient})


# --------------------------------------------------------------------------- encounters

_LINE_SCHEMA = "array<string>"


def encounter_bundles(t: HospitalTables, api_request: DataFrame) -> Applied:
    """Ingest encounters, with or without procedure lines: all or nothing per request."""
    req = rq.requests_of(api_request, "add_encounter", "add_encounter_bundle").select(
        "seq", "op", "actor", "received_at", rq.BODY,
        rq.ts_field("occurred_at").alias("occurred_at"), rq.int_field("duration_minutes").alias("duration_minutes"),
        rq.long_field("patient_id").alias("patient_id"), rq.long_field("resident_id").alias("resident_id"),
        rq.long_field("preceptor_id").alias("preceptor_id"), rq.long_field("unit_id").alias("unit_id"),
        rq.raw("procedures").alias("procs_json"))
    procs_given = (F.col("op") == "add_encounter_bundle") & F.col("procs_json").isNotNull()
    procs_array = F.ltrim(F.col("procs_json")).startswith("[")
    # parsed once: the line facts and the verdicts below both read these rows. Elements are
    # kept as raw texts, so one element that is not an object fails alone (as a line
    # missing its fields) instead of hiding the whole list.
    req = req.withColumn("procs", F.when(procs_given & procs_array, F.from_json("procs_json", _LINE_SCHEMA)))
    procs_array = procs_array & F.col("procs").isNotNull()
    # The body is tested here, so that the joins below move only typed fields and not its text.
    req = settle(req.select(
        "seq", "actor", "received_at", "occurred_at", "duration_minutes", "patient_id", "resident_id", "preceptor_id",
        "unit_id", "procs", (~rq.body_ok()).alias("unreadable"),
        rq.any_missing("occurred_at", "duration_minutes", "patient_id", "resident_id", "preceptor_id").alias("missing"),
        (rq.bad(F.col("occurred_at"), "occurred_at") | rq.bad(F.col("duration_minutes"), "duration_minutes")
         | rq.bad(F.col("patient_id"), "patient_id") | rq.bad(F.col("resident_id"), "resident_id")
         | rq.bad(F.col("preceptor_id"), "preceptor_id") | rq.bad(F.col("unit_id"), "unit_id")
         | (F.col("duration_minutes") <= 0) | (procs_given & ~procs_array)).alias("bad")))
    # Per-request line facts, from one explode of the (small) line arrays.
    elements = req.select("seq", F.posexplode("procs").alias("pos", "text"))
    lines = elements.select("seq", "pos", F.when(F.ltrim(F.col("text")).startswith("{"),
                                                  F.from_json("text", "map<string,string>")).alias("line")).select(
        "seq", "pos", F.col("line").alias("l"),
        rq.long_field("procedure_id", "line").alias("procedure_id"),
        rq.int_field("quantity", "line").alias("quantity"),
        rq.int_field("actual_minutes", "line").alias("actual_minutes"),
        rq.raw("note", "line").alias("note"), rq.ts_field("started_at", "line").alias("started_at"))
    lines = settle(flag_in(lines, "procedure_id", t.procedures, "procedure_id", "proc_ok"))
    line_missing = F.col("l").isNull() | rq.any_missing("procedure_id", "quantity", "actual_minutes", body="l")
    line_bad = (rq.bad(F.col("procedure_id"), "procedure_id", "l") | rq.bad(F.col("quantity"), "quantity", "l")
                | rq.bad(F.col("actual_minutes"), "actual_minutes", "l") | rq.bad(F.col("started_at"), "started_at", "l")
                | (F.col("quantity") <= 0) | (F.col("actual_minutes") <= 0))
    per_request = lines.groupBy("seq").agg(
        F.bool_or(line_missing).alias("line_missing"),
        F.bool_or(~line_missing & line_bad).alias("line_bad"),
        F.bool_or(~line_missing & ~line_bad & ~F.col("proc_ok")).alias("line_unknown"),
        (F.count_distinct("procedure_id") < F.count("*")).alias("line_repeat"))
    req = req.drop("procs").join(per_request, "seq", "left")
    req = flag_in(req, "patient_id", t.patient, "patient_id", "patient_ok")
    req = flag_in(req, "resident_id", _residents(t), "person_id", "resident_ok")
    req = flag_in(req, "preceptor_id", _preceptors(t), "person_id", "preceptor_ok")
    req = flag_in(req, "unit_id", t.units, "unit_id", "unit_ok")
    rule = rq.first_rule(
        ("bad_json", F.col("unreadable")),
        ("missing_field", F.col("missing") | F.col("line_missing")),
        ("bad_value", F.col("bad") | F.col("line_bad")),
        ("unknown_patient", ~F.col("patient_ok")),
        ("unknown_resident", ~F.col("resident_ok")),
        ("unknown_preceptor", ~F.col("preceptor_ok")),
        ("unknown_unit", F.col("unit_id").isNotNull() & ~F.col("unit_ok")),
        ("unknown_procedure", F.col("line_unknown")),
        ("repeated_line", F.col("line_repeat")))
    # settled before numbering, which reads the verdicts several times
    req = settle(req.select("seq", "actor", "received_at", "occurred_at", "duration_minutes", "patient_id", "resident_id",
                            "preceptor_id", "unit_id", rule.alias("rule")))
    req = settle(_with_new_ids(req, F.col("rule").isNull(), t.encounter, "encounter_id", "encounter_id"))
    created = req.where(F.col("rule").isNull())
    new_enc = created.select("encounter_id", "occurred_at", "duration_minutes", "patient_id", "resident_id",
                             "preceptor_id", "unit_id")
    new_lines = (lines.join(created.select("seq", "encounter_id", F.col("occurred_at").alias("enc_at")), "seq")
                 .select("encounter_id", "procedure_id", "quantity", "actual_minutes", "note",
                         F.lit(False).alias("billed"),
                         F.coalesce(F.col("started_at"), F.col("enc_at")).alias("started_at")))
    audit_rows = created.select(
        F.col("seq").alias("audit_id"), "encounter_id", F.lit("INSERT").alias("operation"), "actor",
        F.col("received_at").alias("changed_at"), F.lit(None).cast("string").alias("old_image"),
        F.to_json(F.struct("encounter_id", "occurred_at", "duration_minutes", "patient_id", "resident_id",
                           "preceptor_id", "unit_id"),
                  {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss"}).alias("new_image"))
    all_lines = (t.performed.select("encounter_id", "procedure_id", "actual_minutes")
                 .unionByName(new_lines.select("encounter_id", "procedure_id", "actual_minutes"))
                 .dropDuplicates(["encounter_id", "procedure_id"]))
    outcomes = req.select("seq", F.when(F.col("rule").isNull(), F.lit("created")).otherwise(F.lit("rejected"))
                          .alias("status"), "rule", "encounter_id")
    return Applied(outcomes, {"med_procedure": refresh_means(t.procedures, all_lines, new_lines)},
                   {"encounter": new_enc, "performed": new_lines, "encounter_audit": audit_rows})

