"""Shared helpers for corpus operators: vectorised text transforms and materialisation of intermediate results."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.session import default_settings
from tillhouse.sources.scratch import materialize

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20

# Sized so that a chunk's intermediate arrays, which are several times larger, still fit in the CPU caches.
CHUNK_BYTES = 2**19


def limit_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already configured. Spark's default suits narrow rows, not documents.

    The setting is not restored, because Spark only reads it when a plan is executed.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def chunk_ranges(texts: pa.Array) -> Iterator[slice]:
    """Return slices that divide `texts` into chunks of about `CHUNK_BYTES`, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // CHUNK_BYTES)) + 1
    return map(slice, [0, *boundaries.tolist()], [*boundaries.tolist(), len(texts)])


def sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 with U+FFFD, since Spark does not validate it on read. Binary arrays are unchanged."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [None if text is None else text.decode(errors="replace") for text in raw],
            texts.type,
        )
    return texts


def with_text_columns(
    rows: DataFrame,
    compute_fn: Callable[..., dict],
    schema: pa.Schema,
    text_col: Column | str,
    *extra_cols: Column | str
) -> DataFrame:
    """Add the columns in `schema` to `rows`, replacing existing columns with the same names.

    `compute_fn` receives Arrow arrays: a UTF-8-sanitised chunk of `text_col` and the matching chunks of `extra_cols`.
    It returns a dict mapping each new column name to one value per text. No other columns are sent to Python.
    """
    limit_batch_size(rows.sparkSession)

    def process_batch(*batch: pa.Array) -> pa.Array:
        columns = (sanitize_utf8(batch[0]), *batch[1:])
        results = (
            compute_fn(*(column[chunk] for column in columns))
            for chunk in chunk_ranges(columns[0])
        )
        return pa.concat_arrays(
            [pa.record_batch(result, schema).to_struct_array() for result in results]
        )

    result_struct = arrow_udf(process_batch, from_arrow_schema(schema))(
        text_col, *extra_cols
    )
    # Unpack the struct with a generator so the UDF runs once. A projection would be inlined into every downstream filter.
    return rows.drop(*schema.names).select("*", inline(array(result_struct)))


def settle(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialise `rows` to shared storage so they survive executor loss, and clean up upstream shuffle files."""
    with default_settings(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(rows, purpose)
