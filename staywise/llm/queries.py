"""Queries that run each corpus operator with its production settings over a full table in a data directory.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id,
url, html), ``embeddings`` (vec_id, embedding) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from staywise.llm import warc
from staywise.llm.bpe import BytePairEncoding
from staywise.llm.class_lm import ClassBigramModel
from staywise.llm.decontamination import find_overlap
from staywise.llm.language_id import LanguageIdentifier
from staywise.llm.line_dedup import deduplicate_lines
from staywise.llm.maxscore import quantize, top_k
from staywise.llm.page_differencing import extract_main_text
from staywise.llm.simhash import near_duplicate_groups
from staywise.sources.scratch import scratch_path
from staywise.sources.tables import Table

DOCUMENTS = Table(
    "documents", "doc_id bigint, text string, lang string", required=("doc_id", "text")
)
PAGES = Table(
    "pages",
    "page_id bigint, url string, html string",
    required=("page_id", "url", "html"),
)
EMBEDDINGS = Table("embeddings", "vec_id bigint", required=("vec_id", "embedding"))
BENCHMARK = Table("benchmark", "text string", required=("item_id", "text"))

RANK_FILE = "byte_bpe_50k.tiktoken"


def load_production_encoding(tokenizer_dir: str | None = None) -> BytePairEncoding:
    """Load the 50k byte-level BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return BytePairEncoding.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th vector, with components quantized to steps of 1/256."""
    vectors = EMBEDDINGS.read(spark, data_dir).select(
        col("vec_id").alias("id"), quantize(col("embedding"), scale=256).alias("vector")
    )
    hits = top_k(vectors.filter(col("id") % 50 == 0), vectors, k=5, exclude_own_id=True)
    return hits.withColumnRenamed("id", "vec_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans. A third are held out of training to measure accuracy."""
    docs = DOCUMENTS.read(spark, data_dir).select(
        "doc_id", "text", "lang", _in_fold(1, of=3).alias("held_out")
    )
    identifier = LanguageIdentifier.fit(docs.filter(~col("held_out")))
    return identifier.identify(docs).select(
        "doc_id", "held_out", "lang_pred", "score", "spans"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read the records back. Corrupt bytes appear as rows of type ``gap``."""
    files = warc.write_archives(
        PAGES.read(spark, data_dir), scratch_path(spark, "archives")
    )
    fields = col("fields")
    return warc.read_archives(files).select(
        fields[warc.PAGE_FIELD.lower()].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        fields[warc.REVISITED_PAGE_FIELD.lower()].cast("long").alias("refers_to"),
        "target_uri",
        "damage",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text, the page it was diffed against and the number of lines each step removed."""
    texts = extract_main_text(PAGES.read(spark, data_dir))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "partner_id", "n_shared", "n_furniture"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents and report the earlier line that each removed line duplicates."""
    cleaned = deduplicate_lines(
        DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id",
        "text",
        "n_lines",
        size("removed").cast("long").alias("n_removed"),
        "removed",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(DOCUMENTS.read(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and hash the ids of the matching items."""
    overlap = find_overlap(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return overlap.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size(item_ids).cast("long").alias("n_items"),
        sha2(concat_ws(",", item_ids), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    encoding = load_production_encoding()
    encoded = encoding.encode(DOCUMENTS.read(spark, data_dir))
    return encoded.select("doc_id", *token_summary(encoding, col("token_ids"), spark))


def token_summary(
    encoding: BytePairEncoding, token_ids: Column, spark: SparkSession | None = None
) -> list[Column]:
    """Build the ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` columns used to audit an encoding."""
    return [
        size(token_ids).cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", token_ids.cast("array<string>")), 256).alias("ids_sha256"),
        sha2(encoding.decode(token_ids, spark), 256).alias("decoded_sha256"),
    ]


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the class bigram model and a unigram baseline. A tenth are held out of training."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = _in_fold(0, of=10)
    model = ClassBigramModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a document to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
