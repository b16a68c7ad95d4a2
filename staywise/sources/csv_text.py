"""Parse CSV files stored in a string column, each with its own header.

Spark's CSV reader applies one schema to all files and does not number records, so these files are
parsed with regular expressions instead, still inside the JVM. Commas separate fields, LF or CRLF ends
a record, and a double-quoted field may contain commas, line breaks and doubled quotes. Backslashes
are not escape characters. A leading byte order mark and empty lines are skipped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    get,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

from staywise.functions.text import ColumnOrName

# Missing-value markers written by spreadsheets and DataFrame libraries.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
# Records from files above this size are repartitioned before their fields are parsed.
LARGE_FILE_BYTES = 4 << 20

# All quantifiers are possessive, so matching takes linear time and constant stack space for any field length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\A\x{{FEFF}}|\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def normalize_nulls(col_name: str) -> Column:
    """Convert empty strings and tokens such as ``NA`` and ``None`` to null, leaving other values unchanged."""
    return expr(f"IF(`{col_name}` IN {NULL_TOKENS}, NULL, `{col_name}`)")


def header_names(text_col: ColumnOrName) -> Column:
    """Return the fields of a file's first record, or an empty array if it has no records."""
    first_record = regexp_extract(text_col, _RECORD_PATTERN, 0)
    return when(first_record != "", split_fields(first_record)).otherwise(
        array().cast("array<string>")
    )


def parse_records(
    files_df: DataFrame,
    key_cols: Sequence[str],
    text_col: str,
    header_col: str,
    column_map: Mapping[str, str],
    large_file_bytes: int = LARGE_FILE_BYTES,
) -> DataFrame:
    """Return one row per data record with ``key_cols``, a 1-based ``record_no`` and the mapped string columns.

    ``column_map`` maps names in the ``header_col`` array to output columns. Duplicate names use the first
    occurrence; missing columns and missing trailing fields are null. A record with more fields than the
    header is malformed: its raw text goes in ``overlong_record``, which is null for all other records.
    """
    index_cols = {
        f"_place_of_{column}": expr(
            f"int(array_position(`{header_col}`, {name!r})) - 1"
        )
        for name, column in column_map.items()
    }
    indexed_df = files_df.withColumns({**index_cols, "_width": size(header_col)})
    record_cols = posexplode(
        regexp_extract_all(text_col, lit(_RECORD_PATTERN), 0)
    ).alias("record_no", "_record")

    def explode_records(df: DataFrame) -> DataFrame:
        return df.select(*key_cols, *index_cols, "_width", record_cols).filter(
            "record_no > 0"
        )

    is_large = octet_length(text_col) > large_file_bytes
    repartitioned_df = explode_records(indexed_df.filter(is_large)).repartition(
        *key_cols, "record_no"
    )
    records_df = explode_records(indexed_df.filter(~is_large)).unionByName(
        repartitioned_df
    )

    output_cols = list(column_map.values())
    return (
        records_df.withColumn("_fields", split_fields(col("_record")))
        .withColumns(
            {
                name: get("_fields", index_col)
                for name, index_col in zip(output_cols, index_cols)
            }
        )
        .select(
            *key_cols,
            col("record_no").cast("bigint"),
            *[normalize_nulls(name).alias(name) for name in output_cols],
            when(size("_fields") > col("_width"), col("_record")).alias(
                "overlong_record"
            ),
        )
    )


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields, using a plain comma split if it contains no quotes."""
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(regexp_replace(field, r'\A"|"\z', ""), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
