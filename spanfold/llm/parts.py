"""Numbers packed into few rows: columns of numpy values, as bytes, dealt out by a part number.

Millions of small records cost little to shuffle this way, and a task reads a part as whole arrays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def schema(columns: int) -> str:
    """Spark schema of packed rows."""
    return ", ".join(["part bigint", *(f"c{i} binary" for i in range(columns))])


def packed(part: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One row for each part: its number and its values of each column as bytes."""
    order = np.argsort(part, kind="stable")
    numbers, first = np.unique(part[order], return_index=True)
    ends = np.r_[first, len(part)][1:]
    return pa.RecordBatch.from_arrays(
        [pa.array(numbers.astype(np.int64)), *(
            pa.array([held[a:b].tobytes() for a, b in zip(first, ends, strict=True)], pa.binary())
            for held in (c[order] for c in columns))],
        names=["part", *(f"c{i}" for i in range(len(columns)))])


def unpacked(table: pa.Table, *kinds: type) -> list[np.ndarray]:
    """The values of each column over all rows of a part."""
    return [np.frombuffer(b"".join(table[f"c{i}"].to_pylist()), dtype=kind) for i, kind in enumerate(kinds)]
