"""A plain-Python model that applies requests one at a time, in seq order.

It restates each operation's rules as a direct loop over the requests, keeping the
tables as Python sets and dicts. Tests compare the Spark operators, which settle all
requests at once with joins and keyed aggregates, against it on small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re

KNOWN_OPS = ["register_patient", "register_staff", "patch_patient", "patch_staff", "add_unit", "update_unit",
             "add_shift", "claim_shift", "reschedule_shift", "update_shift_version", "add_encounter",
             "add_encounter_bundle", "add_performed", "remove_performed", "admit_patient", "discharge_patient",
             "delete_row", "rekey_row"]
BLOOD = ["A+", "A-", "B+", "B-", "AB+", "AB-", "O+", "O-"]
KINDS = ["Enfermaria", "UTI", "Pronto-Socorro", "Ambulatorio"]
DAYS = ["Segunda", "Terca", "Quarta", "Quinta", "Sexta", "Sabado", "Domingo"]
PERIODS = ["Manha", "Tarde", "Noite"]
RUN_TIME = dt.datetime(2027, 1, 9)
RUN_DATE = dt.date(2027, 1, 9)
LONG_MAX = 2 ** 63 - 1
INT_MAX = 2 ** 31 - 1


def body(text):
    """The request body as a dict, or None when it is not one JSON object."""
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def text(v):
    """A field as the text Spark's JSON reader yields for it."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v)
    return str(v)


def missing(d, f):
    return d.get(f) is None or d.get(f) == ""


def as_int(v, limit=LONG_MAX):
    if v is None or isinstance(v, bool) or isinstance(v, float):
        return None
    if isinstance(v, int):
        n = v
    elif isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v.strip(" ")):
        n = int(v.strip(" "))
    else:
        return None
    return n if -limit - 1 <= n <= limit else None


def as_ts(v):
    if not isinstance(v, str):
        return None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2})(?::(\d{2}))?", v.strip(" "))
    if not m:
        return None
    try:
        return dt.datetime(*[int(x) for x in m.groups(default="0")])
    except ValueError:
        return None


def as_date(v):
    if not isinstance(v, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", v.strip(" ")):
        return None
    try:
        return dt.date.fromisoformat(v.strip(" "))
    except ValueError:
        return None


def bad(d, f, conv):
    return not missing(d, f) and conv(d.get(f)) is None


def requests(rows, *ops):
    seen, out = set(), []
    for r in sorted(rows, key=lambda r: r["seq"]):
        if r["op"] in ops and r["seq"] not in seen:
            seen.add(r["seq"])
            out.append(r)
    return out


def add_units(api, units):
    names = {u["name"] for u in units}
    next_id = max([u["unit_id"] for u in units if u["unit_id"] is not None], default=0)
    out = {}
    for r in requests(api, "add_unit"):
        d = body(r["body"])
        rule = None
        if d is None:
            rule = "bad_json"
        elif any(missing(d, f) for f in ["name", "kind", "beds"]):
            rule = "missing_field"
        elif bad(d, "beds", lambda v: as_int(v, INT_MAX)):
            rule = "bad_value"
        elif text(d["name"]).strip() == "":
            rule = "blank_name"
        elif text(d["kind"]) not in KINDS:
            rule = "bad_kind"
        elif as_int(d["beds"], INT_MAX) < 0:
            rule = "negative_beds"
        elif text(d["name"]) in names:
            rule = "duplicate_name"
        if rule:
            out[r["seq"]] = ("rejected", rule, None)
        else:
            next_id += 1
            names.add(text(d["name"]))
            out[r["seq"]] = ("created", None, next_id)
    return out


def add_performed(api, encounters, procedures, performed):
    enc = {e["encounter_id"] for e in encounters}
    procs = {p["procedure_id"] for p in procedures}
    pairs = {(p["encounter_id"], p["procedure_id"]) for p in performed}
    out = {}
    for r in requests(api, "add_performed"):
        d = body(r["body"])
        four = ["encounter_id", "procedure_id", "quantity", "actual_minutes"]
        if d is None:
            rule = "bad_json"
        elif any(missing(d, f) for f in four):
            rule = "missing_field"
        elif (bad(d, "encounter_id", as_int) or bad(d, "procedure_id", as_int)
              or bad(d, "quantity", lambda v: as_int(v, INT_MAX)) or bad(d, "actual_minutes", lambda v: as_int(v, INT_MAX))
              or bad(d, "started_at", as_ts)):
            rule = "bad_value"
        elif as_int(d["encounter_id"]) not in enc:
            rule = "unknown_encounter"
        elif as_int(d["procedure_id"]) not in procs:
            rule = "unknown_procedure"
        elif as_int(d["quantity"]) <= 0 or as_int(d["actual_minutes"]) <= 0:
            rule = "not_positive"
        elif (as_int(d["encounter_id"]), as_int(d["procedure_id"])) in pairs:
            rule = "duplicate_line"
        else:
            rule = None
            pairs.add((as_int(d["encounter_id"]), as_int(d["procedure_id"])))
        out[r["seq"]] = ("created" if rule is None else "rejected", rule)
    return out


def remove_unbilled(api, performed):
    rows = {}
    for p in performed:
        rows.setdefault((p["encounter_id"], p["procedure_id"]), []).append(p["billed"])
    out = {}
    for r in requests(api, "remove_performed"):
        d = body(r["body"])
        if d is None or as_int(d.get("encounter_id")) is None or as_int(d.get("procedure_id")) is None:
            out[r["seq"]] = "rejected"
            continue
        key = (as_int(d["encounter_id"]), as_int(d["procedure_id"]))
        if key not in rows:
            out[r["seq"]] = "not_found"
        elif any(b is False for b in rows[key]):
            out[r["seq"]] = "removed"
            del rows[key]
        else:
            out[r["seq"]] = "blocked_billed"
    return out


def admit_patients(api, admissions, patients, units):
    open_patients = {a["patient_id"] for a in admissions if a["discharged_at"] is None}
    known_p = {p["patient_id"] for p in patients}
    known_u = {u["unit_id"] for u in units}
    next_id = max(a["admission_id"] for a in admissions)
    out = {}
    for r in requests(api, "admit_patient"):
        d = body(r["body"])
        if d is None:
            rule = "bad_json"
        elif any(missing(d, f) for f in ["patient_id", "unit_id", "admitted_at"]):
            rule = "missing_field"
        elif bad(d, "patient_id", as_int) or bad(d, "unit_id", as_int) or bad(d, "admitted_at", as_ts):
            rule = "bad_value"
        elif as_int(d["patient_id"]) not in known_p:
            rule = "unknown_patient"
        elif as_int(d["unit_id"]) not in known_u:
            rule = "unknown_unit"
        elif as_int(d["patient_id"]) in open_patients:
            rule = "already_admitted"
        else:
            rule = None
        if rule:
            out[r["seq"]] = ("rejected", rule, None)
        else:
            next_id += 1
            open_patients.add(as_int(d["patient_id"]))
            out[r["seq"]] = ("created", None, next_id)
    return out


def discharge_patients(api, admissions):
    stays = {a["admission_id"]: dict(a) for a in admissions}
    out = {}
    for r in requests(api, "discharge_patient"):
        d = body(r["body"])
        aid = as_int(d.get("admission_id")) if d else None
        if d is None:
            rule = "bad_json"
        elif missing(d, "admission_id"):
            rule = "missing_field"
        elif bad(d, "admission_id", as_int) or bad(d, "discharged_at", as_ts):
            rule = "bad_value"
        elif aid not in stays:
            rule = "not_found"
        elif stays[aid]["discharged_at"] is not None:
            rule = "already_closed"
        else:
            at = as_ts(d.get("discharged_at")) or RUN_TIME
            if at < stays[aid]["admitted_at"]:
                rule = "exit_before_entry"
            else:
                rule = None
                stays[aid]["discharged_at"] = at
        out[r["seq"]] = ("discharged" if rule is None else "rejected", rule, aid)
    return out


def shifts(api, roster, units, professionals, op):
    residents = {p["person_id"] for p in professionals if p["residency_year"] is not None}
    preceptors = {p["person_id"] for p in professionals if p["degree"] is not None}
    known_u = {u["unit_id"] for u in units}
    rows = [(s["shift_id"], s["unit_id"], s["weekday"], s["period"], s["resident_id"]) for s in roster]
    next_id = max(s["shift_id"] for s in roster)
    out = {}
    for r in requests(api, op):
        d = body(r["body"])
        fields = ["unit_id", "weekday", "period", "resident_id", "preceptor_id"]
        status, rule, sid = "rejected", None, None
        if d is None:
            rule = "bad_json"
        elif any(missing(d, f) for f in fields):
            rule = "missing_field"
        elif bad(d, "unit_id", as_int) or bad(d, "resident_id", as_int) or bad(d, "preceptor_id", as_int):
            rule = "bad_value"
        else:
            unit, res, pre = as_int(d["unit_id"]), as_int(d["resident_id"]), as_int(d["preceptor_id"])
            wd, per = text(d["weekday"]), text(d["period"])
            same_slot = [x for x in rows if x[4] == res and x[2] == wd and x[3] == per]
            if any(x[1] != unit for x in same_slot):
                rule = "overlap"
            elif wd not in DAYS:
                rule = "bad_weekday"
            elif per not in PERIODS:
                rule = "bad_period"
            elif same_slot:
                rule = "duplicate"
                sid = min(x[0] for x in same_slot)
            elif unit not in known_u:
                rule = "unknown_unit"
            elif res not in residents:
                rule = "unknown_resident"
            elif pre not in preceptors:
                rule = "unknown_preceptor"
            else:
                next_id += 1
                rows.append((next_id, unit, wd, per, res))
                status, sid = "created", next_id
        if op == "claim_shift" and rule == "duplicate":
            out[r["seq"]] = ("declined", None, sid)
        else:
            out[r["seq"]] = (status, rule, sid if status == "created" else None)
    return out


def register_patients(api, persons):
    ids = {p["national_id"] for p in persons}
    next_id = max(p["person_id"] for p in persons)
    out = {}
    for r in requests(api, "register_patient"):
        d = body(r["body"])
        if d is None:
            rule = "bad_json"
        elif any(missing(d, f) for f in ["name", "national_id", "birth_date", "phone", "blood_type"]):
            rule = "missing_field"
        elif not re.fullmatch(r"[0-9]{11}", text(d["national_id"])):
            rule = "bad_national_id"
        elif as_date(d["birth_date"]) is None or as_date(d["birth_date"]) > RUN_DATE:
            rule = "bad_date"
        elif text(d["name"]).strip() == "":
            rule = "blank_name"
        elif text(d["blood_type"]) not in BLOOD:
            rule = "bad_blood_type"
        elif text(d["national_id"]) in ids:
            rule = "duplicate_national_id"
        else:
            rule = None
        if rule:
            out[r["seq"]] = ("rejected", rule, None)
        else:
            next_id += 1
            ids.add(text(d["national_id"]))
            out[r["seq"]] = ("created", None, next_id)
    return out


def patch_patients(api, patients):
    known = {p["patient_id"] for p in patients}
    out = {}
    for r in requests(api, "patch_patient"):
        d = body(r["body"])
        if d is None:
            rule = "bad_json"
        elif d.get("patient_id") is None:
            rule = "missing_field"
        elif as_int(d["patient_id"]) not in known:
            rule = "not_found"
        else:
            changes = d.get("changes") if isinstance(d.get("changes"), dict) else {}
            blood = changes.get("blood_type")
            rule = "bad_blood_type" if blood is not None and text(blood) not in BLOOD else None
        out[r["seq"]] = ("updated" if rule is None else "rejected", rule)
    return out


def coerce(api):
    out = {}
    for r in requests(api, "add_encounter"):
        d = body(r["body"])
        if d is None:
            continue
        errors = []
        for f, conv in [("patient_id", as_int), ("resident_id", as_int), ("preceptor_id", as_int),
                        ("unit_id", as_int), ("duration_minutes", lambda v: as_int(v, INT_MAX)), ("occurred_at", as_ts)]:
            if bad(d, f, conv):
                errors.append(f)
        out[r["seq"]] = errors
    return out


DEGREES = ["Especialista", "Mestre", "Doutor", "Pos-Doutor", "Livre-Docente"]
YEARS = ["R1", "R2", "R3"]


def register_staff(api, persons, professionals):
    nids = {p["national_id"] for p in persons}
    lics = {p["license_no"] for p in professionals}
    next_id = max(p["person_id"] for p in persons)
    out = {}
    for r in requests(api, "register_staff"):
        d = body(r["body"])
        rule = None
        if d is None:
            rule = "bad_json"
        else:
            role = text(d.get("role"))
            need = ["name", "national_id", "birth_date", "phone", "role", "license_no", "hired_on", "specialty"]
            need += ["residency_year"] if role == "resident" else ["degree"] if role == "preceptor" else []
            if any(missing(d, f) for f in need):
                rule = "missing_field"
            elif role not in ("resident", "preceptor"):
                rule = "bad_role"
            elif not re.fullmatch(r"[0-9]{11}", text(d["national_id"])):
                rule = "bad_national_id"
            elif any(as_date(d[f]) is None or as_date(d[f]) > RUN_DATE for f in ["birth_date", "hired_on"]):
                rule = "bad_date"
            elif text(d["name"]).strip() == "":
                rule = "blank_name"
            elif text(d["specialty"]).strip() == "":
                rule = "blank_specialty"
            elif role == "resident" and text(d["residency_year"]) not in YEARS:
                rule = "bad_residency_year"
            elif role == "preceptor" and text(d["degree"]) not in DEGREES:
                rule = "bad_degree"
            elif text(d["national_id"]) in nids:
                rule = "duplicate_national_id"
            elif text(d["license_no"]) in lics:
                rule = "duplicate_license"
        if rule:
            out[r["seq"]] = ("rejected", rule, None)
        else:
            next_id += 1
            nids.add(text(d["national_id"]))
            lics.add(text(d["license_no"]))
            out[r["seq"]] = ("created", None, next_id)
    return out


def patch_staff(api, professionals):
    lic = {p["person_id"]: p["license_no"] for p in professionals}
    res = {p["person_id"] for p in professionals if p["residency_year"] is not None}
    pre = {p["person_id"] for p in professionals if p["degree"] is not None}
    out = {}
    for r in requests(api, "patch_staff"):
        d = body(r["body"])
        rule = None
        if d is None:
            rule = "bad_json"
        elif missing(d, "role") or d.get("person_id") is None:
            rule = "missing_field"
        else:
            pid = as_int(d["person_id"])
            role = text(d["role"])
            ch = d.get("changes") if isinstance(d.get("changes"), dict) else {}
            ch = {k: text(v) for k, v in ch.items() if v is not None}
            if not ((role == "resident" and pid in res) or (role == "preceptor" and pid in pre)):
                rule = "not_found"
            elif any(ch.get(k) == "" for k in ["phone", "license_no", "specialty"]):
                rule = "cleared_required"
            elif "residency_year" in ch and ch["residency_year"] not in YEARS:
                rule = "bad_residency_year"
            elif "degree" in ch and ch["degree"] not in DEGREES:
                rule = "bad_degree"
            elif "license_no" in ch and any(q != pid and v == ch["license_no"] for q, v in lic.items()):
                rule = "duplicate_license"
            if rule is None:
                lic[pid] = ch.get("license_no", lic[pid])
                res.update({pid} if "residency_year" in ch else ())
                pre.update({pid} if "degree" in ch else ())
        out[r["seq"]] = ("updated" if rule is None else "rejected", rule)
    return out


def versioned_updates(api, roster, professionals):
    state = {s["shift_id"]: [s["version"] or 1, s["preceptor_id"]] for s in roster}
    pre = {p["person_id"] for p in professionals if p["degree"] is not None}
    out = {}
    for r in requests(api, "update_shift_version"):
        d = body(r["body"])
        fields = ["shift_id", "expected_version", "preceptor_id"]
        known = d is not None and as_int(d.get("shift_id")) in state
        current = state[as_int(d["shift_id"])][0] if known else None
        if d is None:
            out[r["seq"]] = ("rejected", "bad_json", None)
        elif any(missing(d, f) for f in fields):
            out[r["seq"]] = ("rejected", "missing_field", current)
        elif bad(d, "shift_id", as_int) or bad(d, "expected_version", lambda v: as_int(v, INT_MAX)) \
                or bad(d, "preceptor_id", as_int):
            out[r["seq"]] = ("rejected", "bad_value", current)
        elif as_int(d["shift_id"]) not in state:
            out[r["seq"]] = ("rejected", "not_found", None)
        else:
            s = state[as_int(d["shift_id"])]
            if as_int(d["expected_version"]) != s[0]:
                out[r["seq"]] = ("rejected", "version_conflict", s[0])
            elif as_int(d["preceptor_id"]) not in pre:
                out[r["seq"]] = ("rejected", "unknown_preceptor", s[0])
            else:
                if as_int(d["preceptor_id"]) != s[1]:
                    s[0] += 1
                    s[1] = as_int(d["preceptor_id"])
                out[r["seq"]] = ("applied", None, s[0])
    return out


def update_units(api, units):
    names = {u["unit_id"]: u["name"] for u in units}
    out = {}
    for r in requests(api, "update_unit"):
        d = body(r["body"])
        if d is None:
            rule = "bad_json"
        elif any(missing(d, f) for f in ["unit_id", "name", "kind", "beds"]):
            rule = "missing_field"
        elif bad(d, "unit_id", as_int) or bad(d, "beds", lambda v: as_int(v, INT_MAX)):
            rule = "bad_value"
        elif as_int(d["unit_id"]) not in names:
            rule = "not_found"
        elif text(d["name"]).strip() == "":
            rule = "blank_name"
        elif text(d["kind"]) not in KINDS:
            rule = "bad_kind"
        elif as_int(d["beds"], INT_MAX) < 0:
            rule = "negative_beds"
        elif any(u != as_int(d["unit_id"]) and n == text(d["name"]) for u, n in names.items()):
            rule = "duplicate_name"
        else:
            rule = None
            names[as_int(d["unit_id"])] = text(d["name"])
        out[r["seq"]] = ("updated" if rule is None else "rejected", rule)
    return out


DELETE_KEYS = {"person": "person_id", "patient": "patient_id", "professional": "person_id",
               "allergy": "allergy_id", "care_unit": "unit_id", "med_procedure": "procedure_id",
               "encounter": "encounter_id", "duty_shift": "shift_id", "admission": "admission_id"}


def cascade_delete(api, tables):
    """Delete requests one at a time; tables maps name -> list of row dicts."""
    present = {name: {r[key] for r in tables[name] if r[key] is not None} for name, key in DELETE_KEYS.items()}
    pairs = {(r["encounter_id"], r["procedure_id"]) for r in tables["performed"]}
    enc = {r["encounter_id"]: r for r in tables["encounter"]}
    adm = {r["admission_id"]: r for r in tables["admission"]}
    shifts = {r["shift_id"]: r for r in tables["duty_shift"]}
    allergies = {r["patient_id"]: set(r["allergy_ids"] or []) for r in tables["patient"]}
    out = {}
    for r in requests(api, "delete_row"):
        d = body(r["body"])
        if d is None or missing(d, "table") or missing(d, "key") or bad(d, "key", as_int) \
                or text(d["table"]) not in DELETE_KEYS:
            out[r["seq"]] = "rejected"
            continue
        table, key = text(d["table"]), as_int(d["key"])
        if key not in present[table]:
            out[r["seq"]] = "not_found"
            continue
        rows, blockers = [(table, key)], []
        live_enc = [e for e in enc.values() if e["encounter_id"] in present["encounter"]]
        if table in ("person", "patient") and key in present["patient"]:
            rows.append(("patient", key))
            rows += [("admission", a) for a, v in adm.items() if v["patient_id"] == key and a in present["admission"]]
            blockers += [e for e in live_enc if e["patient_id"] == key]
        if table in ("person", "professional") and key in present["professional"]:
            rows.append(("professional", key))
            rows += [("duty_shift", s) for s, v in shifts.items()
                     if key in (v["resident_id"], v["preceptor_id"]) and s in present["duty_shift"]]
            blockers += [e for e in live_enc if key in (e["resident_id"], e["preceptor_id"])]
        if table == "care_unit":
            rows += [("duty_shift", s) for s, v in shifts.items() if v["unit_id"] == key and s in present["duty_shift"]]
            blockers += [e for e in live_enc if e["unit_id"] == key]
            blockers += [a for a, v in adm.items() if v["unit_id"] == key and a in present["admission"]]
        if table == "med_procedure":
            blockers += [p for p in pairs if p[1] == key]
        if table == "allergy":
            blockers += [p for p, al in allergies.items() if key in al and p in present["patient"]]
        if blockers:
            out[r["seq"]] = "restricted"
            continue
        for name, k in rows:
            present[name].discard(k)
        if table == "encounter":
            for p in [p for p in pairs if p[0] == key]:
                pairs.discard(p)
        out[r["seq"]] = "deleted"
    return out


def cascade_rekey(api, tables):
    keys = {"person": "person_id", "care_unit": "unit_id", "med_procedure": "procedure_id",
            "encounter": "encounter_id", "allergy": "allergy_id", "duty_shift": "shift_id",
            "admission": "admission_id"}
    present = {name: {r[key] for r in tables[name] if r[key] is not None} for name, key in keys.items()}
    out = {}
    for r in requests(api, "rekey_row"):
        d = body(r["body"])
        if d is None or any(missing(d, f) for f in ["table", "old_id", "new_id"]) \
                or bad(d, "old_id", as_int) or bad(d, "new_id", as_int) or text(d["table"]) not in keys:
            out[r["seq"]] = "rejected"
            continue
        table, old, new = text(d["table"]), as_int(d["old_id"]), as_int(d["new_id"])
        if old not in present[table]:
            out[r["seq"]] = "not_found"
        elif new in present[table]:
            out[r["seq"]] = "key_taken"
        else:
            present[table].discard(old)
            present[table].add(new)
            out[r["seq"]] = "rekeyed"
    return out


def sync_allergies(api, patients, allergies):
    """(patient, name) of every name in a patient's last list, with whether the dictionary lacked it."""
    known, ids, latest = {a["name"] for a in allergies}, {p["patient_id"] for p in patients}, {}
    for r in requests(api, "patch_patient"):
        d = body(r["body"])
        if d is not None and as_int(d.get("patient_id")) in ids and isinstance(d.get("allergies"), list):
            latest[as_int(d["patient_id"])] = {text(n).strip() for n in d["allergies"] if n is not None} - {""}
    return {(p, n, n not in known) for p, names in latest.items() for n in names}


def reschedule_shifts(api, roster, professionals):
    residents = {p["person_id"] for p in professionals if p["residency_year"] is not None}
    shifts = {s["shift_id"]: [s["resident_id"], s["unit_id"], s["weekday"], s["period"]] for s in roster}
    out = {}
    fields = ["resident_id", "from_weekday", "from_period", "to_weekday", "to_period"]
    for r in requests(api, "reschedule_shift"):
        d = body(r["body"])
        if d is None:
            out[r["seq"]] = ("rejected", "bad_json", 0)
            continue
        if any(missing(d, f) for f in fields):
            out[r["seq"]] = ("rejected", "missing_field", 0)
            continue
        if bad(d, "resident_id", as_int):
            out[r["seq"]] = ("rejected", "bad_value", 0)
            continue
        res = as_int(d["resident_id"])
        src = (text(d["from_weekday"]), text(d["from_period"]))
        dst = (text(d["to_weekday"]), text(d["to_period"]))
        mine = {sid: v for sid, v in shifts.items() if v[0] == res}
        moving = [sid for sid, v in mine.items() if (v[2], v[3]) == src]
        target_units = {v[1] for v in mine.values() if (v[2], v[3]) == dst}
        moving_units = {mine[sid][1] for sid in moving}
        if res not in residents:
            rule = "unknown_resident"
        elif dst[0] not in DAYS:
            rule = "bad_weekday"
        elif dst[1] not in PERIODS:
            rule = "bad_period"
        elif src == dst:
            rule = "same_slot"
        elif not moving:
            rule = "no_source_shift"
        elif moving_units & target_units:
            rule = "conflict"
        elif target_units or len(moving_units) > 1:
            rule = "overlap"
        else:
            rule = None
            for sid in moving:
                shifts[sid][2], shifts[sid][3] = dst
        out[r["seq"]] = ("moved" if rule is None else "rejected", rule, 0 if rule else len(moving))
    return out


def encounter_bundles(api, encounters, patients, professionals, units, procedures):
    known_p = {p["patient_id"] for p in patients}
    res = {p["person_id"] for p in professionals if p["residency_year"] is not None}
    pre = {p["person_id"] for p in professionals if p["degree"] is not None}
    known_u = {u["unit_id"] for u in units}
    procs = {p["procedure_id"] for p in procedures}
    next_id = max(e["encounter_id"] for e in encounters)
    long_ = as_int

    def int_(v):
        return as_int(v, INT_MAX)

    out = {}
    for r in requests(api, "add_encounter", "add_encounter_bundle"):
        d = body(r["body"])
        rule = None
        if d is None:
            rule = "bad_json"
        else:
            lines = d.get("procedures") if r["op"] == "add_encounter_bundle" else None
            line_list = lines if isinstance(lines, list) else []
            required = ["occurred_at", "duration_minutes", "patient_id", "resident_id", "preceptor_id"]
            line_fields = ["procedure_id", "quantity", "actual_minutes"]
            if any(missing(d, f) for f in required) or any(
                    not isinstance(x, dict) or any(missing(x, f) for f in line_fields) for x in line_list):
                rule = "missing_field"
            elif (bad(d, "occurred_at", as_ts) or bad(d, "duration_minutes", int_)
                  or any(bad(d, f, long_) for f in ["patient_id", "resident_id", "preceptor_id", "unit_id"])
                  or int_(d["duration_minutes"]) <= 0 or (lines is not None and not isinstance(lines, list))
                  or any(bad(x, "procedure_id", long_) or bad(x, "quantity", int_) or bad(x, "actual_minutes", int_)
                         or bad(x, "started_at", as_ts) or int_(x["quantity"]) <= 0 or int_(x["actual_minutes"]) <= 0
                         for x in line_list)):
                rule = "bad_value"
            elif long_(d["patient_id"]) not in known_p:
                rule = "unknown_patient"
            elif long_(d["resident_id"]) not in res:
                rule = "unknown_resident"
            elif long_(d["preceptor_id"]) not in pre:
                rule = "unknown_preceptor"
            elif not missing(d, "unit_id") and long_(d["unit_id"]) not in known_u:
                rule = "unknown_unit"
            elif any(long_(x["procedure_id"]) not in procs for x in line_list):
                rule = "unknown_procedure"
            elif len({long_(x["procedure_id"]) for x in line_list}) < len(line_list):
                rule = "repeated_line"
        if rule:
            out[r["seq"]] = ("rejected", rule, None)
        else:
            next_id += 1
            out[r["seq"]] = ("created", None, next_id)
    return out
