"""Loading raw tables under the application's constraints.

The application's database refuses a row that breaks a value check, points at a missing parent or repeats
a unique value. ``load_valid`` applies the same constraints to whole exports: tables are judged in the
order of their foreign keys, each against the parents that were written before, so a refused parent
refuses its children, down to the last level.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.schema import BLOOD_TYPES, DEGREES, PERIODS, PRIMARY_KEYS, RESIDENCY_YEARS, RISK_LEVELS, UNIT_KINDS, WEEKDAYS
from wardlake.sources.ingest import typed_table

ACCEPTED = "accepted"


@dataclass(frozen=True)
class Constraints:
    """What a table's rows must keep to.

    ``valid`` gives the conditions on values for a date that counts as today; a NULL condition refuses.
    ``parents`` maps a column to the kind of id it must hold if it holds any. Of rows that agree in
    ``unique``, only the one with the smallest first column is written.
    """

    valid: Callable[[dt.date], list[Column]]
    parents: dict[str, str] = field(default_factory=dict)
    unique: tuple[str, ...] = ()


def _filled(column: str) -> Column:
    return F.col(column).rlike(r"\S")


#: In an order that puts parents before their children.
CONSTRAINTS: dict[str, Constraints] = {
    "person": Constraints(lambda today: [_filled("name"), F.col("national_id").rlike(r"\A[0-9]{11}\z"), F.col("birth_date") <= F.lit(today)],
                          unique=("national_id",)),
    "allergy": Constraints(lambda today: [_filled("name")], unique=("name",)),
    "care_unit": Constraints(lambda today: [F.col("kind").isin(UNIT_KINDS), F.col("beds") >= 0], unique=("name",)),
    "med_procedure": Constraints(lambda today: [_filled("name"), F.col("expected_minutes") > 0,
                                                F.col("risk_level").isNull() | F.col("risk_level").isin(RISK_LEVELS)], unique=("code",)),
    "patient": Constraints(lambda today: [F.col("blood_type").isin(BLOOD_TYPES)], {"patient_id": "person"}),
    "professional": Constraints(lambda today: [_filled("specialty"), F.col("hired_on") <= F.lit(today)], {"person_id": "person"}, ("license_no",)),
    "duty_shift": Constraints(lambda today: [F.col("weekday").isin(WEEKDAYS), F.col("period").isin(PERIODS)],
                              {"resident_id": "resident", "preceptor_id": "preceptor", "unit_id": "unit"}, ("resident_id", "weekday", "period")),
    "admission": Constraints(lambda today: [F.col("discharged_at").isNull() | (F.col("discharged_at") >= F.col("admitted_at"))],
                             {"patient_id": "patient", "unit_id": "unit"}),
    "encounter": Constraints(lambda today: [F.col("duration_minutes") > 0],
                             {"patient_id": "patient", "resident_id": "resident", "preceptor_id": "preceptor", "unit_id": "unit"}),
    "performed": Constraints(lambda today: [F.col("quantity") > 0, F.col("actual_minutes") > 0], {"encounter_id": "encounter", "procedure_id": "procedure"}),
}

#: Kind of id -> table, its column, and what makes a written row count as one.
PARENT_IDS: dict[str, tuple[str, str, Callable[[], Column]]] = {
    "person": ("person", "person_id", lambda: F.lit(True)),
    "patient": ("patient", "patient_id", lambda: F.lit(True)),
    "resident": ("professional", "person_id", lambda: F.col("residency_year").isin(RESIDENCY_YEARS)),
    "preceptor": ("professional", "person_id", lambda: F.col("degree").isin(DEGREES)),
    "unit": ("care_unit", "unit_id", lambda: F.lit(True)),
    "procedure": ("med_procedure", "procedure_id", lambda: F.lit(True)),
    "encounter": ("encounter", "encounter_id", lambda: F.lit(True)),
}


def judge_rows(rows: DataFrame, table: str, parent_ids: Callable[[str], DataFrame], today: dt.date) -> DataFrame:
    """``rows``, exact repeats once, with the first constraint they break in ``rule``: value, parent, duplicate or accepted.

    ``parent_ids`` returns the ids of a kind that exist, in a column ``id``.
    """
    own, columns, key = CONSTRAINTS[table], rows.columns, PRIMARY_KEYS[table][0]
    # Clustered by key, the repeats go without a further shuffle, and so does a join on that key.
    rows = rows.repartition(key).distinct()
    valid = reduce(lambda a, b: a & b, [F.coalesce(c, F.lit(False)) for c in own.valid(today)])
    missing = F.lit(False)
    for column, kind in own.parents.items():
        known = parent_ids(kind).select(F.col("id").alias(column), F.lit(True).alias(f"_{column}_known"))
        rows = rows.join(known, column, "left")
        missing = missing | (F.col(column).isNotNull() & F.col(f"_{column}_known").isNull())
    rows = rows.select(*columns, F.when(~valid, "value").when(missing, "parent").otherwise(ACCEPTED).alias("rule"))
    if own.unique:
        repeated = (rows.where(F.col("rule") == ACCEPTED).groupBy(*own.unique)
                    .agg(F.min(key).alias("_first"), F.count("*").alias("_rows")).where("_rows > 1").drop("_rows"))
        later = (F.col("rule") == ACCEPTED) & (F.col(key) > F.col("_first"))
        rows = rows.join(repeated, list(own.unique), "left").select(*columns, F.when(later, "duplicate").otherwise(F.col("rule")).alias("rule"))
    return rows


def read_written(spark: SparkSession, target: str, table: str) -> DataFrame:
    """The accepted rows of a table that ``load_valid`` wrote."""
    return spark.read.parquet(f"{target}/{table}/rule={ACCEPTED}")


def load_valid(spark: SparkSession, source: str, target: str, today: dt.date) -> DataFrame:
    """Write all tables of ``source`` to ``target`` and return ``table_name, key, rule`` for each refused row.

    Every table is written once, its rows parted by ``rule``: the accepted ones are a table that keeps all
    constraints, the refused ones lie beside it. A rerun overwrites what an earlier one wrote.
    """
    def parent_ids(kind: str) -> DataFrame:
        table, column, counts = PARENT_IDS[kind]
        written = spark.read.parquet(f"{target}/{table}").where((F.col("rule") == ACCEPTED) & counts())
        return written.select(F.col(column).alias("id")).distinct()

    refused = []
    for table in CONSTRAINTS:
        judged = judge_rows(typed_table(spark, source, table), table, parent_ids, today)
        judged.write.mode("overwrite").partitionBy("rule").parquet(f"{target}/{table}")
        key = F.concat_ws("|", *[F.col(c).cast("string") for c in PRIMARY_KEYS[table]])
        refused.append(spark.read.schema(judged.schema).parquet(f"{target}/{table}").where(F.col("rule") != ACCEPTED)
                       .select(F.lit(table).alias("table_name"), key.alias("key"), "rule"))
    return reduce(lambda a, b: a.unionByName(b), refused)
