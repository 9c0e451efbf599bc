"""Tables that operators write for themselves in the folder all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.session import fresh_dir

#: Tasks that share the rows of one frequent key.
PARTS = 256


def keep_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back.

    Cuts the lineage at a table that outlives lost executors, and computes ``df`` once however often
    the result is read. The folder stays: frames that the caller still holds read it.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = 2_000_000) -> DataFrame:
    """``df``, a narrow table of ids, marked for broadcast if it has at most ``rows`` rows."""
    return F.broadcast(df) if df.count() <= rows else df


def join_spread(rows: DataFrame, by_key: DataFrame, key: str, spread: str) -> DataFrame:
    """Inner join of ``rows`` with ``by_key``, which has one row for each ``key``.

    The rows of one key are dealt over up to ``PARTS`` tasks by their value of ``spread``, and the key's row
    goes to those tasks only, so a key that holds a large share of all rows does not end in one task.
    """
    dealt = rows.withColumn("__part", F.pmod(F.xxhash64(spread), F.lit(PARTS)))
    parts = dealt.select(key, "__part").distinct()
    return dealt.join(by_key.join(parts, key), [key, "__part"]).drop("__part")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores after it until no column of ``df`` is called so."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
