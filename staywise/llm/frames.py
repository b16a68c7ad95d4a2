"""Column and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    concat_ws,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from staywise.operators.lookup import LookupTable
from staywise.sources.scratch import local_table

# Keep the broadcast threshold low: tasks hold whole documents in memory alongside their lookup tables.
BROADCAST_BYTES = 32 << 20


def lookup(frame: DataFrame, *keys: str) -> LookupTable:
    """Materialize a lookup table and measure its size, so that joins broadcast it only if it is small."""
    return LookupTable.build(frame, keys, BROADCAST_BYTES)


def session_constant(
    spark: SparkSession, values: list, data_type: str, cast_to: str | None = None
) -> Column:
    """Store a large constant array in a session variable named by its content hash and return it as a column.

    Spark prints literals in full in every plan description and retains those of its last thousand queries. A
    variable stays in packed form, and plans refer to it only by name. Casting the returned column would unpack it,
    so use ``cast_to`` instead. The column is valid only in this session.
    """
    variable_type = cast_to or data_type
    name = f"staywise_{sha256(repr((values, data_type, variable_type)).encode()).hexdigest()}"
    try:
        # Replacing the variable would expose a null to other threads until it is set again.
        spark.sql(f"DECLARE VARIABLE {name} {variable_type}")
    except AnalysisException as error:
        if error.getCondition() != "VARIABLE_ALREADY_EXISTS":
            raise
    value_df = local_table(spark, [(values,)], f"value {data_type}")
    spark.sql(
        f"SET VARIABLE ({name}) = (SELECT CAST(value AS {variable_type}) FROM {{row}})",
        row=value_df,
    )
    return col(name)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is null or not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def drop_positions(items: Column, positions: Column) -> Column:
    """Remove the array elements at the zero-based ``positions``, in linear time."""
    return let(
        items,
        lambda arr: transform(
            array_except(index_range(size(arr)), positions), lambda i: arr[i]
        ),
    )


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null join key from the document id and a hash of its text."""
    return concat_ws(":", col(id_column).cast("string"), F.hex(xxhash64(text_column)))


def pack_row(frame: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all input columns in the struct ``row`` and add ``temp_columns``, avoiding name collisions."""
    return frame.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_columns.items()),
    )


def unpack_row(frame: DataFrame, **results: Column) -> DataFrame:
    """Undo :func:`pack_row` and add ``results``, replacing any input columns with the same names."""
    # Compute the results first, so that they cannot resolve a temporary column's name to a restored input column.
    computed = frame.select(
        "row", *(column.alias(f"result_{name}") for name, column in results.items())
    )
    columns = {
        name.lower(): computed["row"][name].alias(name)
        for name in frame.schema["row"].dataType.names
    }
    columns |= {
        name.lower(): computed[f"result_{name}"].alias(name) for name in results
    }
    return computed.select(*columns.values())
