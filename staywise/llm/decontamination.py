"""Benchmark decontamination by exact word n-gram matching, using only DataFrame functions.

Texts are tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. The
benchmark's n-gram hashes are broadcast if their measured size allows. Every document n-gram is checked against these
hashes, and only the matches are built into strings, verified exactly and shuffled.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    least,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    translate,
    when,
    xxhash64,
)

from staywise.llm.frames import (
    document_key,
    lookup,
    pack_row,
    index_range,
    unpack_row,
    drop_positions,
)

WINDOW_WORDS = 10

# Non-alphanumeric ASCII characters, listed individually so the regex uses a lookup table instead of range checks.
_SEPARATORS = "".join(
    f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` and the overlapping benchmark ``item_ids`` to every document.

    ``benchmark`` has ``item_id`` and ``text`` columns. An n-gram is ``window_words`` consecutive words of an item, or
    the whole item if it is shorter. ``hit_words`` holds the zero-based positions of the document's words covered by
    any matching n-gram. Both arrays are sorted and deduplicated, and are empty for a clean document.

    Null and empty texts have no words in either input. An item with a null id contributes to ``hit_words`` but not
    to ``item_ids``. Documents with null or duplicate ids are each matched on their own text. Existing columns with
    the same names as the output columns are replaced.
    """
    packed = pack_row(
        docs,
        key=document_key(id_column, text_column),
        n_words=regexp_count(text_column, lit(_WORD)),
    )
    return unpack_row(
        packed.join(
            _find_contaminated_documents(
                docs, benchmark, window_words, id_column, text_column
            ),
            "key",
            "left",
        ),
        n_words=coalesce("n_words", lit(0)).cast("long"),
        hit_words=coalesce("hit_words", array()),
        item_ids=coalesce("item_ids", array()),
    )


def remove_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop documents in which :func:`find_overlap` finds a match and return the other rows unchanged."""
    overlaps = _find_contaminated_documents(
        docs, benchmark, window_words, id_column, text_column
    )
    return unpack_row(
        pack_row(docs, key=document_key(id_column, text_column)).join(
            overlaps, "key", "left_anti"
        )
    )


def remove_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the words matched by :func:`find_overlap` and their trailing separators, keeping all rows."""
    packed = pack_row(docs, key=document_key(id_column, text_column))
    text = col("row")[text_column]
    leading_separators = regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
    word_spans = regexp_extract_all(text, lit(f"{_WORD}[{_SEPARATORS}]*"), 0)
    cleaned_text = concat(
        leading_separators, array_join(drop_positions(word_spans, col("hit_words")), "")
    )
    return unpack_row(
        packed.join(
            _find_contaminated_documents(
                docs, benchmark, window_words, id_column, text_column
            ),
            "key",
            "left",
        ),
        **{text_column: when(col("hit_words").isNull(), text).otherwise(cleaned_text)},
    )


def _find_contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return ``key, hit_words, item_ids`` for each contaminated document."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    items = _with_words(benchmark, col("item_id"), "text").withColumn(
        "width", least(size("words"), lit(window_words))
    )
    item_ngrams = _windows(items.filter(col("width") > 0), "item_id")
    ngram_lookup = lookup(
        item_ngrams.groupBy("hash", "width", "phrase").agg(
            collect_set("item_id").alias("item_ids")
        )
    )
    widths = sorted(
        row.width for row in ngram_lookup.table.select("width").distinct().collect()
    )

    tokenized_docs = _with_words(
        docs, document_key(id_column, text_column).alias("key"), text_column
    )
    doc_ngrams = _windows(
        tokenized_docs.withColumn("width", explode(lit(widths).cast("array<int>"))),
        "key",
    )
    candidates = doc_ngrams.join(
        ngram_lookup.hinted.select("hash"), "hash", "left_semi"
    )
    verified = candidates.join(
        ngram_lookup.hinted.select("phrase", "item_ids"), "phrase"
    )
    hit_positions = sequence("start", col("start") + col("width") - 1)
    overlaps = verified.groupBy("key").agg(
        _union_arrays(hit_positions).alias("hit_words"),
        _union_arrays("item_ids").alias("item_ids"),
    )
    return lookup(overlaps, "key").hinted


def _with_words(frame: DataFrame, owner: Column, text_column: str) -> DataFrame:
    lowercased = translate(text_column, ascii_uppercase, ascii_lowercase)
    words = frame.select(
        owner, regexp_extract_all(lowercased, lit(_WORD), 0).alias("words")
    )
    return words.withColumn("hashes", transform("words", lambda word: xxhash64(word)))


def _windows(texts: DataFrame, owner: str) -> DataFrame:
    """Explode texts into n-grams of ``width`` words. Codegen defers building ``phrase`` until a later step reads it."""
    exploded = texts.withColumn(
        "start", explode(index_range(size("hashes") - col("width") + 1))
    )
    slice_start = col("start") + 1
    width = col("width")
    return exploded.select(
        owner,
        "start",
        "width",
        xxhash64(F.slice("hashes", slice_start, width)).alias("hash"),
        concat_ws(" ", F.slice("words", slice_start, width)).alias("phrase"),
    )


def _union_arrays(arrays: Column | str) -> Column:
    return sort_array(array_distinct(flatten(collect_set(arrays))))
