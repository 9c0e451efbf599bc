"""Idempotent seeding: add seed rows to a target only while the target is empty."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def load_if_empty(target: DataFrame, seed: DataFrame) -> DataFrame:
    """The target unchanged if it has any row, else the seed rows.

    Emptiness is tested with a one-row probe of the target, so the check costs one
    small task whatever the target's size; applying it again changes nothing.
    """
    probe = target.select(F.lit(1).alias("__k")).limit(1)
    seeded = (seed.withColumn("__k", F.lit(1)).join(F.broadcast(probe), "__k", "left_anti").drop("__k"))
    return target.unionByName(seeded.select(*target.columns))
