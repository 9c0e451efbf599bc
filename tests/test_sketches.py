"""Sketch-based dashboards stay within their error bounds of the exact answers."""

from __future__ import annotations

import pytest

import os

from tests.conftest import data_root, duck_with_tables, scale_dir
from wardlake.plans import data_jobs

EXACT_DISTINCT = """
SELECT CAST(date_trunc('month', occurred_at) AS DATE) AS month, unit_id, count(DISTINCT encounter_id) AS encounters,
       count(DISTINCT patient_id) AS patients
FROM encounter GROUP BY ALL
"""

EXACT_DURATIONS = """
SELECT unit_id, list(duration_minutes ORDER BY duration_minutes) AS d
FROM (SELECT DISTINCT encounter_id, unit_id, duration_minutes FROM encounter) GROUP BY unit_id
"""


def _folder(sf):
    return os.path.join(data_root(), "odd") if sf == "odd" else scale_dir(sf)


@pytest.mark.parametrize("sf", ["0.001", "0.01", "odd"])
def test_distinct_patients_within_bounds(spark, sf):
    folder = _folder(sf)
    exact = {(r[0], r[1]): (r[2], r[3])
             for r in duck_with_tables(folder, ["encounter"]).execute(EXACT_DISTINCT).fetchall()}
    got = {(r.month, r.unit_id): (r.encounters, r.patients_estimate)
           for r in data_jobs.approx_distinct_patients(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, (enc, est) in got.items():
        true_enc, true_patients = exact[key]
        assert enc == true_enc
        if true_patients <= 100:
            assert est == true_patients
        assert abs(est - true_patients) <= 0.05 * true_patients


def _nearest_rank(values: list[int], q_num: int, q_den: int) -> int:
    n = len(values)
    rank = -(-q_num * n // q_den)  # smallest rank r with r / n >= q
    return values[max(rank, 1) - 1]


@pytest.mark.parametrize("sf", ["0.001", "0.01", "odd"])
def test_duration_quantiles_within_bounds(spark, sf):
    folder = _folder(sf)
    exact = {r[0]: [v for v in r[1] if v is not None]
             for r in duck_with_tables(folder, ["encounter"]).execute(EXACT_DURATIONS).fetchall()}
    got = {r.unit_id: r for r in data_jobs.approx_duration_quantiles(spark, folder).collect()}
    assert set(got) == set(exact)
    for unit, values in exact.items():
        row = got[unit]
        assert row.n == len(values)
        if not values:
            assert row.p50 is None and row.p90 is None
            continue
        for got_value, (num, den) in [(row.p50, (1, 2)), (row.p90, (9, 10))]:
            want = _nearest_rank(values, num, den)
            assert got_value in values
            ranks = [i + 1 for i, v in enumerate(values) if v == got_value]
            want_rank = -(-num * len(values) // den)
            assert min(abs(r - want_rank) for r in ranks) <= 0.01 * len(values) or got_value == want
            assert abs(got_value - want) <= 0.05 * abs(want) or got_value == want
