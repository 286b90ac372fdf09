"""Vectors as whole numbers, so that sums and comparisons of them are exact on every machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Larger components count as this, so that products of long vectors still fit 64 bits.
PEAK = (1 << 27) - 1


def usable(vector: Column) -> Column:
    """Whether a vector is there and holds no null and no infinite or undefined component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def whole(vector: Column, scale: int) -> Column:
    """Each component ``x`` as the whole number ``floor(scale * x)``, held between -``PEAK`` and ``PEAK``."""
    return F.transform(vector, lambda x: F.floor(
        F.greatest(F.lit(-float(PEAK)), F.least(F.lit(float(PEAK)), x.cast("double") * scale))).cast("int"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column as a matrix of whole numbers; vectors shorter than ``width`` end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < np.asarray(column.value_lengths())[:, None]] = np.asarray(column.flatten())
    return out


def exact(*arrays: np.ndarray) -> list[np.ndarray]:
    """The arrays as floats if sums of their products stay exact in them (and are then much faster), else as they are."""
    peak = max((int(np.abs(a).max()) for a in arrays if a.size), default=0)
    width = max(a.shape[-1] for a in arrays)
    return [a.astype(np.float64) for a in arrays] if 4 * width * (peak + 1) ** 2 < 1 << 53 else list(arrays)


def blocks(batches: Iterable[pa.RecordBatch], rows: int = 1 << 16) -> Iterator[pa.Table]:
    """Join small record batches to tables of at least ``rows`` rows, the last one aside."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= rows:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if n:
        yield pa.Table.from_batches(held)
