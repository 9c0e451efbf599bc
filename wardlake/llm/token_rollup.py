"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A ledger is a folder of small additive rows. Inserted documents add to the totals, deleted ones subtract,
and revised ones subtract their old counts and add the new. Every batch of changes is summed before it is
written and carries its name; if a batch is committed again, after a lost answer or a restarted job, the
totals still count it once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm.store import broadcast_if_small, keep_table
from wardlake.llm.tokens import default_tokenizer, encoded_slices

KEYS = ["source", "lang", "version"]
LEDGER = "batch string, attempt string, source string, lang string, version string, n_documents long, n_tokens long"


def count_tokens(documents: DataFrame, version: str, tokenizer: str | None = None) -> DataFrame:
    """``doc_id, source, lang, version, n_tokens`` of every whole text, its end id included."""
    tokenizer = tokenizer or default_tokenizer()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [np.diff(offsets) for _, _, offsets in encoded_slices(batch.column(3), tokenizer)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(np.concatenate([*sizes, np.empty(0, np.int64)]), pa.int64())],
                                             ["doc_id", "source", "lang", "n_tokens"])

    rows = documents.select(F.col("doc_id").cast("long"), *[F.col(c).cast("string") for c in ("source", "lang", "text")])
    return (rows.mapInArrow(count, "doc_id long, source string, lang string, n_tokens long")
            .select("doc_id", "source", "lang", F.lit(version).alias("version"), "n_tokens"))


def signed_changes(new: DataFrame | None = None, old: DataFrame | None = None) -> DataFrame:
    """Changes of the totals: ``new`` counts come in, ``old`` ones go; a revised document is in both."""
    parts = [rows.select(*KEYS, F.lit(sign).alias("n_documents"), (sign * F.col("n_tokens")).alias("n_tokens"))
             for rows, sign in ((new, 1), (old, -1)) if rows is not None]
    changes = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return changes.groupBy(*KEYS).agg(*[F.sum(c).cast("long").alias(c) for c in ("n_documents", "n_tokens")])


def changes_between(old: DataFrame, new: DataFrame, version: str, tokenizer: str | None = None) -> DataFrame:
    """``signed_changes`` that lead from one state of the documents to the next.

    Only documents that came, went or differ in id, source, language or text are encoded. Repeated rows count
    as often as they occur.
    """
    columns = ["doc_id", "source", "lang", "text"]
    content = F.unhex(F.md5(F.to_json(F.struct(*columns))))  # leaves nulls out, so they differ from empty values
    old, new = (rows.select(F.col("doc_id").cast("long"), *[F.col(c).cast("string") for c in columns[1:]]).withColumn("content", content)
                for rows in (old, new))
    marks = old.select("content", F.lit(-1).alias("n")).unionAll(new.select("content", F.lit(1).alias("n")))
    changed = broadcast_if_small(keep_table(marks.groupBy("content").agg(F.sum("n").alias("n")).where("n <> 0").select("content"),
                                            "changed_documents"))
    gone, come = (count_tokens(rows.join(changed, "content", "left_semi"), version, tokenizer) for rows in (old, new))
    return signed_changes(new=come, old=gone)


def commit_batch(ledger: str, batch: str, changes: DataFrame) -> None:
    """Append a batch of ``signed_changes`` under its name; committing a name again changes nothing.

    Of commits of one name that run at the same time, one counts.
    """
    spark = changes.sparkSession
    try:
        if not spark.read.schema(LEDGER).parquet(ledger).where(F.col("batch") == batch).isEmpty():
            return
    except AnalysisException as missing:  # the first batch makes the folder
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    entry = spark.range(1).select(*[F.lit(None).cast("string").alias(c) for c in KEYS],  # a batch without changes is known by it
                                  *[F.lit(0).cast("long").alias(c) for c in ("n_documents", "n_tokens")])
    (changes.select(*KEYS, "n_documents", "n_tokens").unionAll(entry)
     .select(F.lit(batch).alias("batch"), F.lit(uuid.uuid4().hex).alias("attempt"), *KEYS, "n_documents", "n_tokens")
     .coalesce(1).write.mode("append").parquet(ledger))  # one row per source, language and version


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """``source, lang, version, n_documents, n_tokens`` over all batches; emptied groups are left out."""
    rows = spark.read.schema(LEDGER).parquet(ledger)
    counted = rows.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return (rows.join(counted, ["batch", "attempt"]).groupBy(*KEYS)
            .agg(F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")).where("n_documents <> 0 or n_tokens <> 0"))
