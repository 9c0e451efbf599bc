"""Runnable corpus jobs: each reads a table folder and returns a result per document or page.

Every job has the signature ``job(spark, source) -> DataFrame``; ``source`` holds ``documents.parquet``,
``pages.parquet`` and ``labels.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm import (
    exact_dedup,
    html_extract,
    line_rules,
    lm_score,
    ngram_join,
    packing,
    quality_model,
    simhash,
    source_mix,
    spelling,
    token_align,
    token_output,
    token_rollup,
)
from wardlake.llm.store import broadcast_if_small
from wardlake.session import fresh_dir


def _documents(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(f"{source}/documents.parquet")


def find_exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Which document stays of every group of equal texts."""
    return exact_dedup.exact_duplicates(_documents(spark, source))


def mix_by_source(spark: SparkSession, source: str) -> DataFrame:
    """How many words of every document a mix with weights 3, 1, 2 takes."""
    return source_mix.mix_sources(_documents(spark, source)).drop("source", "copies")


def write_token_ids(spark: SparkSession, source: str) -> DataFrame:
    """Write all documents as token-id files; return every document's place and checksum from the files."""
    path = fresh_dir(spark, "token_files")
    token_output.write_token_files(_documents(spark, source), path)
    return token_output.token_checksums(token_output.read_token_files(spark, path))


def pack_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Place all documents in training sequences of 4096 tokens."""
    return packing.pack_documents(_documents(spark, source))


def apply_line_rules(spark: SparkSession, source: str) -> DataFrame:
    """Counts and verdict of the line-first quality rules for every document."""
    return line_rules.judge_lines(_documents(spark, source)).select(
        "doc_id", *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                             "base_failed", "kept", "lost_words")])


def find_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return ngram_join.near_duplicates(_documents(spark, source))


def extract_page_text(spark: SparkSession, source: str) -> DataFrame:
    """The main text of every web page."""
    return html_extract.extract_text(spark.read.parquet(f"{source}/pages.parquet"))


def score_like_good_texts(spark: SparkSession, source: str) -> DataFrame:
    """Cross-entropy difference between texts labelled good and all documents, for every document."""
    documents = _documents(spark, source)
    good = spark.read.parquet(f"{source}/labels.parquet").where("quality = 1 and toxic = 0").select("doc_id").distinct()
    return lm_score.cross_entropy_difference(documents, documents.join(broadcast_if_small(good), "doc_id", "left_semi"))


def score_document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Quality score of every document, from a model that never sees a fifth of the labels."""
    documents, labels = _documents(spark, source), spark.read.parquet(f"{source}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = quality_model.train(documents, labels.where(~held_out))
    return quality_model.score_quality(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def total_token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Commit all documents to a new ledger as one batch and return its totals."""
    ledger = fresh_dir(spark, "token_ledger")
    counts = token_rollup.count_tokens(_documents(spark, source), "word_bpe_49k")
    token_rollup.commit_batch(ledger, "initial load", token_rollup.signed_changes(new=counts))
    return token_rollup.totals(spark, ledger)


def fingerprint_documents(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprint of every document, and how near it stays to that of an edited text and of the next document."""
    return simhash.compare_with_edited(_documents(spark, source))


def group_spelling_variants(spark: SparkSession, source: str) -> DataFrame:
    """The more frequent form of every word of the documents, after typing errors were put into them."""
    return spelling.group_variants(spelling.count_words(spelling.drop_letters(spelling.letter_runs(_documents(spark, source)))))


def align_two_tokenizers(spark: SparkSession, source: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, with corpus counts of their linked ids."""
    return token_align.align_tokenizers(_documents(spark, source))
