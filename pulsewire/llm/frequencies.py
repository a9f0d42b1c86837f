"""How often shingles occur in a whole corpus, as a small table of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLOT_BITS = 22
_BLOCK = 4096


def slots(hashes: np.ndarray) -> np.ndarray:
    """The place of each hash in the table."""
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def frequency_classes(table: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterable[np.ndarray]]) -> np.ndarray:
    """The number of binary digits of each slot's count, over the hashes that ``hashes_of`` finds in ``table``.

    Hashes may share a slot, so the classes tell the frequent from the rare but
    nothing may depend on one count.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for hashes in hashes_of(batch):
                np.add.at(total, slots(hashes), 1)
        blocks = total.reshape(-1, _BLOCK)
        some = np.flatnonzero(blocks.any(axis=1))
        for part in np.array_split(some, len(some) // 64 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array([x.tobytes() for x in blocks[part]], pa.binary())], ["block", "value"])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {}
        for batch in batches:
            for block, value in zip(batch["block"].to_pylist(), batch["value"].to_pylist(), strict=True):
                total[block] = total.get(block, 0) + np.frombuffer(value, np.int64)
        digits = [np.frexp(x.astype(np.float64))[1].astype(np.uint8).tobytes() for x in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(digits, pa.binary())], ["block", "value"])

    schema = "block int, value binary"
    classes = np.zeros(1 << SLOT_BITS, np.uint8).reshape(-1, _BLOCK)
    for block, value in table.mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).collect():
        classes[block] = np.frombuffer(value, np.uint8)
    return classes.reshape(-1)
