"""Cutting lineage at a stage boundary with a reliable checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardlake.session import checkpoint_dir


def settle(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's shared checkpoint folder and continue from there.

    Used where several outputs derive from one set of verdicts, so the verdicts are
    computed once, and where an iterative job would otherwise grow its lineage.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
