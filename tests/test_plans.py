"""Plan checks: reports stay JVM-side, prune columns and push filters into the scan."""

from __future__ import annotations

import pytest

from tests.conftest import scale_dir
from wardlake.operators import apply
from wardlake.operators import reports as report_operators
from wardlake.plans import data_jobs, reports
from wardlake.sources.tables import HospitalTables

REPORT_JOBS = ["monthly_unit_stats", "top_procedures", "patient_directory", "staff_directory", "role_lookup",
               "encounter_log", "recent_encounters", "admitted_patient_encounters", "december_encounter_procedures",
               "admission_history", "entity_counts", "resident_avg_duration", "resident_ranking", "busy_preceptors",
               "monthly_shift_load", "patients_without_risk", "unit_wait_time", "current_inpatients",
               "supervision_gaps", "cohort_preceptors", "resident_risk_share", "first_free_slot",
               "january_roster_calendar"]
DATA_JOBS = ["refresh_procedure_avg", "procedure_time_variance", "approx_distinct_patients", "duplicate_keys",
             "orphan_rows", "shift_overlaps", "capture_audit", "audit_field_changes", "recent_audit"]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORT_JOBS + DATA_JOBS)
def test_no_python_in_batch_plans(spark, name):
    job = getattr(reports, name, None) or getattr(data_jobs, name)
    plan = physical_plan(job(spark, scale_dir("0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_monthly_report_prunes_and_reuses(spark):
    df = reports.monthly_unit_stats(spark, scale_dir("0.01"))
    df.collect()
    plan = physical_plan(df)
    assert "ReadSchema: struct<encounter_id:bigint,occurred_at:timestamp_ntz,duration_minutes:int,unit_id:bigint>" \
        in df._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "ReusedExchange" in plan


def test_month_filter_reaches_the_scan(spark):
    df = reports.busy_preceptors(spark, scale_dir("0.01"))
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [IsNotNull(occurred_at), GreaterThanOrEqual(occurred_at" in text


def test_encounter_log_shuffles_encounters_once_to_drop_copies(spark):
    people = spark.createDataFrame([(1, "Ana"), (2, "Rui"), (3, None), (4, "Eva")], "person_id long, name string")
    # made-up encounters: (id, patient, resident, preceptor), one stored twice, some without a known person or an id
    rows = [(1, 1, 2, 3), (1, 1, 2, 3), (2, 4, 4, 4), (3, 9, 2, 3), (4, 1, 9, 3), (5, 1, 2, 9), (6, None, 2, 3), (7, 1, None, 3), (None, 1, 2, 3)]
    encounters = spark.createDataFrame(rows, "encounter_id long, patient_id long, resident_id long, preceptor_id long")
    t = HospitalTables.of(spark, {"person": people, "encounter": encounters.selectExpr(
        "*", "CAST(NULL AS TIMESTAMP_NTZ) AS occurred_at", "CAST(NULL AS INT) AS duration_minutes")})
    log = report_operators.encounter_log(t)
    assert sorted((r.encounter_id, r.patient, r.resident, r.preceptor) for r in log.collect()) == [
        (1, "Ana", "Rui", None), (2, "Eva", "Eva", "Eva")]
    assert physical_plan(report_operators.encounter_log(HospitalTables(spark, scale_dir("0.001")))).count("REPARTITION_BY") == 1


def test_key_lookups_do_not_shuffle_the_large_tables(spark):
    t = HospitalTables(spark, scale_dir("0.01"))
    pair = ["encounter_id", "procedure_id"]
    requests = t.performed.where("encounter_id < 50").select(*pair)
    plan = physical_plan(apply.requested_rows(t.performed, requests, pair))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    changed = physical_plan(apply.remove_unbilled(t, t.api_request).tables["performed"])
    assert "BroadcastHashJoin" in changed and "hashpartitioning" not in changed
