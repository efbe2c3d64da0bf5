"""Runs of words that repeat with a period, such as stuck templates and loops.

A run is a stretch of words in which words ``period`` apart are equal, for the
smallest such period, and that cannot grow at either end.  It counts from
REPEATS periods and LEAST_WORDS words on.

Long periods are found by minimizers on several scales.  A scale covers periods
from P to half as much again.  It hashes every stretch of L words, L being its
longest period, and marks those that are the least of some window.  Within a
run the marks repeat at the distance of the period, and no stretch of L words
repeats sooner, so each mark and the next equal one give a place and a period.
From there the words themselves are compared in both directions.  Periods too
short for that come from comparing all words with those a few places on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.llm.byte_words import mixed, numbered, ranges, text_bytes, words
from salesframe.llm.common import id_and_text, slices, with_id

LEAST_WORDS = 24
#: Periods that a run has at least.
REPEATS = 3
#: Periods up to this one are found by direct comparison.
SHORT_PERIOD = 8


def _sliding(find: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``find`` (least or greatest) over every window of ``width`` values."""
    step = 1
    while step * 2 <= width:
        values = find(values[:-step], values[step:])
        step *= 2
    return find(values[: len(values) - (width - step)], values[width - step :]) if width > step else values


def _stretch_hashes(word: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` words in a row, by doubling."""
    found, step = mixed(word.astype(np.uint64) + np.uint64(1)), 1
    join = lambda a, b: mixed(a * np.uint64(0x9E3779B97F4A7C15) + b)
    while step * 2 <= length:
        found = join(found[:-step], found[step:])
        step *= 2
    rest = length - step
    return join(found[: len(found) - rest], found[rest:]) if rest else found


def _close_repeats(word: np.ndarray, period: int) -> np.ndarray:
    """Places from which on enough words equal those ``period`` later."""
    need = max(LEAST_WORDS, REPEATS * period) - period
    if len(word) < need + period:
        return np.zeros(0, np.int64)
    found = _sliding(np.logical_and, word[:-period] == word[period:], need)
    return np.flatnonzero(found & ~np.concatenate([[False], found[:-1]]))


def _far_repeats(word: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods from ``low`` to ``high`` that minimizers suggest."""
    hashes = _stretch_hashes(word, high)
    width = 2 * low - high + 1
    if len(hashes) < 2 * width:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = _sliding(np.minimum, hashes, width)
    # a place is marked if it is the least of any window that it lies in
    edge = np.zeros(width - 1, np.uint64)
    marked = np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, least, edge]), width) == hashes)
    order = np.argsort(hashes[marked], kind="stable")
    place = marked[order]
    apart = np.diff(place)
    near = np.flatnonzero((np.diff(hashes[place].view(np.int64)) == 0) & (apart >= low) & (apart <= high))
    return place[near], apart[near]


def _equal_ahead(word: np.ndarray, at: int, period: int, step: int) -> int:
    """Words in a row, from ``at`` on in direction ``step``, that equal those ``period`` later."""
    found, size = 0, 64
    while True:
        a = at if step > 0 else max(at - size + 1, 0)
        b = min(at + size, len(word) - period) if step > 0 else at + 1
        if a >= b:
            return found
        other = np.flatnonzero(word[a:b] != word[a + period : b + period])
        if len(other):
            return found + int(other[0] if step > 0 else b - a - 1 - other[-1])
        found, at, size = found + b - a, (b if step > 0 else a - 1), size * 2


def runs_of(word: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs in texts of ``sizes`` words, whose numbers follow one another in
    ``word``, as rows (start in ``word``, length, period) in this order."""
    # each text ends in a number of its own, so no run crosses it
    ends = np.cumsum(sizes)
    own = np.insert(word, ends, -1 - np.arange(len(sizes)))
    starts = ends - sizes + np.arange(len(sizes))
    found: dict[tuple[int, int], int] = {}

    def grow(places: np.ndarray, periods: np.ndarray, base: np.ndarray, word: np.ndarray) -> None:
        order = np.lexsort([places, periods])
        last, end = 0, 0
        for at, period in zip(places[order].tolist(), periods[order].tolist(), strict=True):
            if period == last and at + period < end:
                continue
            before = _equal_ahead(word, at - 1, period, -1) if at else 0
            length = before + _equal_ahead(word, at, period, 1) + period
            last, end = period, at - before + length
            if length >= max(LEAST_WORDS, REPEATS * period):
                key = (int(base[at - before]), length)
                found[key] = min(period, found.get(key, period))

    everywhere = np.arange(len(own))
    for period in range(1, SHORT_PERIOD + 1):
        places = _close_repeats(own, period)
        grow(places, np.full(len(places), period), everywhere, own)
    low = SHORT_PERIOD + 1
    while (long := np.flatnonzero(sizes >= REPEATS * low)).size:
        high = low + low // 2 - 1
        place = ranges(starts[long], sizes[long] + 1)
        grow(*_far_repeats(own[place], low, high), place, own[place])
        low = high + 1
    rows = np.array([(start, length, period) for (start, length), period in found.items()], np.int64).reshape(-1, 3)
    rows[:, 0] -= np.searchsorted(starts, rows[:, 0], "right") - 1
    return rows[np.lexsort([rows[:, 2], rows[:, 0]])]


def _collapsed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, sizes: np.ndarray, runs: np.ndarray) -> pa.Array:
    """Each text's words without the repeats in its runs, one blank between two."""
    edges = np.zeros(len(starts) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(edges)[:-1] == 0)
    text = np.repeat(np.arange(len(sizes)), sizes)[kept]
    lengths = ends[kept] - starts[kept] + 1
    if len(kept):
        lengths[np.append(text[1:] != text[:-1], True)] -= 1
    found = np.append(data, np.uint8(32))[ranges(starts[kept], lengths)]
    blanks = np.cumsum(lengths)[:-1][text[1:] == text[:-1]] - 1
    found[blanks] = 32
    offsets = np.concatenate([[0], np.cumsum(np.bincount(text, lengths, len(sizes)).astype(np.int64))])
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(found)).cast(pa.string())


def _described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    for batch in slices(batches, 1 << 20):
        data, offsets = text_bytes(batch.column("text"))
        starts, ends, sizes = words(data, offsets)
        runs = runs_of(numbered(data, starts, ends)[0], sizes)
        first = np.cumsum(sizes) - sizes
        of = np.searchsorted(np.cumsum(sizes), runs[:, 0], "right")
        within = pa.StructArray.from_arrays([pa.array(runs[:, 0] - first[of]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], fields=list(fields))
        cuts = pa.array(np.searchsorted(of, np.arange(len(sizes) + 1)).astype(np.int32))
        yield pa.record_batch(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(cuts, within), _collapsed(data, starts, ends, sizes, runs)],
            ["doc_id", "n_words", "runs", "collapsed"],
        )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find every run of repeating words in each text.  Words end at ASCII white space.

    Returns one row per input row: doc_id, n_words, runs (start, length and
    period of each in words, by start and then period) and collapsed (the words
    that no run repeats after its first period, with one blank between two).
    Every row is judged alone, so repeated rows and missing ids change nothing.
    Null and empty texts have no runs and an empty collapsed text; an empty
    table gives an empty result.  A text is never cut, so a task needs about
    ten times the memory of its longest one.
    """
    docs = id_and_text(docs)
    fields = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.mapInArrow(_described, with_id(docs, fields))


def with_strongest_run(found: DataFrame) -> DataFrame:
    """Add ``strongest``: the run with the most periods, exactly compared; of
    equal ones the first, and then the one with the shortest period."""

    def better(best, run):
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    return found.withColumn("strongest", F.aggregate("runs", none, better))
