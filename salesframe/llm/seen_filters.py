"""Two Bloom filters over a corpus: hashes seen once and hashes seen twice.

Each task reduces its hashes to bit positions.  Positions meet by segment of
the filters, where a bit that two tasks have seen becomes twice-seen.  The
twice-seen filter then holds every hash that occurs twice, and few others.  Its
size follows the input up to MAX_BITS; beyond that it lets more hashes pass,
and never misses one.

On request, occurrences are also summed over all tasks, for a third filter: the
hashes that the whole corpus has very often.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from salesframe.llm.common import slices

#: Most bits of a filter: 64 MB.
MAX_BITS = 1 << 29
SEGMENT_BITS = 1 << 20
#: Tasks whose positions are merged before all are.
TASKS_TOGETHER = 4096


def filter_bits(expected: int) -> int:
    """Size of a filter for about ``expected`` distinct hashes."""
    return min(MAX_BITS, max(SEGMENT_BITS, 1 << (16 * expected).bit_length()))


def bit_of(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes & np.uint64(bits - 1)).astype(np.int64)


def passes(twice: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the filter suspects to occur twice, or often."""
    at = bit_of(hashes, len(twice) * 8)
    return (twice[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)


def _positions(hashes_of: Callable, bits: int, frequent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() // TASKS_TOGETHER

        def row(segment: int, *found: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch(
                [pa.array([segment], pa.int32()), pa.array([task], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in found)],
                ["segment", "part", "once", "twice", "times"],
            )

        found = [np.zeros(0, np.uint64), *(hashes_of(b.column("text")) for b in slices(batches, 1 << 20))]
        hashes, seen = np.unique(np.concatenate(found), return_counts=True)
        at = bit_of(hashes, bits)
        order = np.argsort(at, kind="stable")
        at, seen = at[order], seen[order]
        cuts = np.searchsorted(at, np.arange(0, bits + 1, SEGMENT_BITS))
        for segment, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            if b > a:
                own = (at[a:b] % SEGMENT_BITS).astype(np.uint32)
                again = seen[a:b] > 1
                again[1:] |= own[1:] == own[:-1]
                yield row(segment, own, own[again], np.minimum(seen[a:b], frequent).astype(np.uint16) if frequent else own[:0])

    return run


def _merging(marks: Callable, frequent: int, last: bool = False):
    """Merges one segment's rows into one, as two bit maps.  ``marks`` reads a row's part.
    ``times`` counts each position of ``once``, up to ``frequent``; the ``last``
    merging makes it a bit map of those that reach it."""

    def merged(rows: pd.DataFrame) -> pd.DataFrame:
        once, twice = np.zeros(SEGMENT_BITS, bool), np.zeros(SEGMENT_BITS, bool)
        total = np.zeros(SEGMENT_BITS if frequent else 0, np.int64)
        for a, b, times in zip(rows["once"], rows["twice"], rows["times"], strict=True):
            a, b = marks(a), marks(b)
            if frequent:
                np.add.at(total, a, np.frombuffer(times, np.uint16).astype(np.int64))
            twice[b] = True
            twice[a[once[a]]] = True
            once[a] = True
        often = total >= frequent
        if last:
            times = np.packbits(often) if often.any() else total[:0]
        else:
            times = np.minimum(total[once], frequent).astype(np.uint16) if frequent else total
        bits = {"once": [np.packbits(once).tobytes()], "twice": [np.packbits(twice).tobytes()], "times": [times.tobytes()]}
        return pd.DataFrame({"segment": rows["segment"][:1], "part": [0], **bits})

    return merged


def _from_bits(packed: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(packed, np.uint8)))


def twice_seen(docs: DataFrame, hashes_of: Callable, expected: int, frequent: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The twice-seen filter of the hashes that ``hashes_of`` finds in each batch
    of texts, and one of those that all texts together have ``frequent`` times
    (65535 at most) or more, which is empty if there are none."""
    bits = filter_bits(expected)
    fields = "segment int, part int, once binary, twice binary, times binary"
    parts = docs.select("text").mapInArrow(_positions(hashes_of, bits, frequent), fields)
    parts = parts.groupBy("segment", "part").applyInPandas(_merging(lambda x: np.frombuffer(x, np.uint32), frequent), fields)
    whole = parts.groupBy("segment").applyInPandas(_merging(_from_bits, frequent, last=True), fields)
    found, often = np.zeros(bits // 8, np.uint8), np.zeros(0, np.uint8)
    step = SEGMENT_BITS // 8
    # the bits of two filters, so twice MAX_BITS at most
    for row in whole.select("segment", "twice", "times").collect():
        own = slice(row["segment"] * step, (row["segment"] + 1) * step)
        found[own] = np.frombuffer(bytes(row["twice"]), np.uint8)
        if row["times"]:
            often = often if len(often) else np.zeros(bits // 8, np.uint8)
            often[own] = np.frombuffer(bytes(row["times"]), np.uint8)
    return found, often
