"""Helpers for passing size-bounded Arrow batches to NumPy code and converting its output back to Spark columns."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 * 2**20

_ROWS_PER_BATCH = 256

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]


def arrow_schema(schema: StructType | str) -> pa.Schema:
    """Convert a Spark schema or DDL string to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of at most ``max_bytes`` of ``column`` plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
        )
        for start, end in pairwise([*starts.tolist(), len(batch)]):
            yield batch.slice(start, end - start)


def map_slices(
    df: DataFrame,
    column: str,
    func: Callable[[pa.RecordBatch], Columns],
    ddl: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of a DataFrame. It must return the columns in ``ddl``, with any number of rows."""
    schema = arrow_schema(ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column, max_bytes):
            yield pa.RecordBatch.from_pydict(func(batch), schema)

    return df.mapInArrow(process_batches, ddl)


def to_bytes_list(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert a string column to a list of bytes. Nulls become empty bytes."""
    return (
        column.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def texts_of(column: pa.Array | pa.ChunkedArray) -> Iterator[str]:
    """Yield each value as a string. Nulls become empty strings, and invalid UTF-8 is replaced with U+FFFD."""
    for start in range(0, len(column), _ROWS_PER_BATCH):
        yield from [
            value.decode(errors="replace")
            for value in to_bytes_list(column.slice(start, _ROWS_PER_BATCH))
        ]


def passthrough_columns(df: DataFrame, reserved_names: Sequence[str]) -> list[Column]:
    """Return the columns that an operator passes through: all except those in ``reserved_names``."""
    return [
        col("`{}`".format(name.replace("`", "``")))
        for name in df.columns
        if name.lower() not in reserved_names
    ]
