"""Vectorised kernels for packing, aggregating and deduplicating Arrow batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

_NARROW_TYPES = (np.int8, np.int16, np.float32)


def _serialize_array(values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"values": pa.array([values.astype(float).tobytes()], pa.binary())}
    )


def _deserialize_arrays(column: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    return (np.frombuffer(value.as_buffer()) for value in column)


def _downcast(values: np.ndarray) -> np.ndarray:
    """Downcast the values to the smallest dtype that represents them losslessly."""
    with np.errstate(invalid="ignore", over="ignore"):
        candidates = (values.astype(dtype) for dtype in _NARROW_TYPES)
        return next(
            (
                candidate
                for candidate in candidates
                if np.array_equal(candidate, values)
            ),
            values,
        )


def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch into one binary row: a type code per column, followed by the column values.

    Every later pass transfers the row to Python again, so counts and flags are downcast rather
    than stored as doubles.
    """
    for batch in batches:
        columns = [
            _downcast(column.to_numpy().astype(float)) for column in batch.columns
        ]
        type_codes = "".join(column.dtype.char for column in columns).encode()
        yield pa.record_batch(
            {"values": pa.array([b"".join([type_codes, *columns])], pa.binary())}
        )


def _unpack_block(packed: pa.Buffer, columns: int) -> np.ndarray:
    dtypes = [np.dtype(code) for code in packed[:columns].to_pybytes().decode()]
    num_rows = (len(packed) - columns) // sum(dtype.itemsize for dtype in dtypes)
    block = np.empty((columns, num_rows))
    offset = columns
    for values, dtype in zip(block, dtypes):
        values[:] = np.frombuffer(packed, dtype, num_rows, offset)
        offset += num_rows * dtype.itemsize
    return block


def aggregate_blocks(
    batches: Iterator[pa.RecordBatch],
    measure: Callable[[np.ndarray], np.ndarray],
    columns: int,
) -> Iterator[pa.RecordBatch]:
    """Apply ``measure`` to a task's packed blocks and sum the results, yielding at most one row."""
    total = None
    for batch in batches:
        for packed in batch["values"]:
            block_total = measure(_unpack_block(packed.as_buffer(), columns))
            total = block_total if total is None else total + block_total
    if total is not None:
        yield _serialize_array(total)


def sum_totals(totals: pa.Table) -> np.ndarray:
    """Sum the packed partial totals in the table, which must not be empty."""
    return sum(_deserialize_arrays(totals["values"]))


def merge_totals(totals: pa.Table) -> pa.Table:
    """Reduce the packed partial totals of one bucket to a single row."""
    return pa.table(
        {"values": [sum_totals(totals).tobytes()], "bucket": totals["bucket"][:1]}
    )


def is_first(keys: pa.Array) -> pa.Array:
    """Return a mask marking the first occurrence of each key in the batch. Nulls compare equal."""
    codes = keys.dictionary_encode(null_encoding="encode").indices.to_numpy()
    mask = np.zeros(len(codes), bool)
    mask[np.unique(codes, return_index=True)[1]] = True
    return pa.array(mask)
