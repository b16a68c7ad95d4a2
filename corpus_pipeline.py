"""Corpus preprocessing pipeline: language filtering, line and document deduplication, decontamination, tokenization.

Each stage consumes the output of the previous one. All stages except the last preserve their input columns,
regardless of column names, and an empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from staywise.llm.decontamination import remove_documents
from staywise.llm.frames import pack_row, unpack_row
from staywise.llm.language_id import LanguageIdentifier
from staywise.llm.line_dedup import deduplicate_lines, is_blank
from staywise.llm.queries import (
    BENCHMARK,
    DOCUMENTS,
    load_production_encoding,
    token_summary,
)
from staywise.llm.simhash import drop_near_duplicates
from staywise.sources.scratch import materialize

# Low enough to keep a text that is evenly split between two languages.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not confidently identified as a language learned from the ``lang`` labels.

    Null texts and texts without letters are dropped. Rows with a null label are excluded from training but still
    scored. If there are no labels at all, every text that contains a letter is kept.
    """
    identifier = LanguageIdentifier.fit(docs)
    scored_df = identifier.identify(pack_row(docs, text=col("text")))
    is_accepted = (
        col("score") >= MIN_LANGUAGE_SCORE
        if identifier.languages
        else col("text").rlike(r"\p{L}")
    )
    return unpack_row(scored_df.filter(is_accepted))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicates of earlier lines, update ``n_chars``, and drop documents that become blank as a result.

    Documents with no removed lines, including null and blank ones, are unchanged. Duplicate rows get the same result.
    """
    deduplicated_df = deduplicate_lines(
        pack_row(docs, doc_id=col("doc_id"), text=col("text"))
    )
    text = col("text")
    is_unchanged = size("removed") == 0
    updates = {"text": text}
    if "n_chars" in docs.columns:
        updates["n_chars"] = when(is_unchanged, col("row.n_chars")).otherwise(
            length(text)
        )
    return unpack_row(deduplicated_df.filter(is_unchanged | ~is_blank(text)), **updates)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest ID, per near-duplicate group. Texts without words form a single group."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return remove_documents(docs, BENCHMARK.read(spark, sf_dir))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and digests of the IDs and decoded text. A null text has no tokens."""
    encoding = load_production_encoding()
    summary_cols = token_summary(encoding, col("token_ids"), docs.sparkSession)
    return encoding.encode(docs).select("doc_id", *summary_cols, "token_ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage for the next."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
