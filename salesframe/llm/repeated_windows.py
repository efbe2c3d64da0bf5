"""Removal of repeated passages by a depth-limited radix sort of suffixes.

Only the first WINDOW bytes of a suffix matter: groups of suffixes that are
equal to that depth are exactly the repeated windows.  The sort goes from the
most significant digit on, and what is alone after a pass is dropped.

1. The first digit of a suffix is the smallest hash of the short strings within
   its window.  Neighbouring suffixes mostly share it, so a run of them travels
   as one row: its digit, a digest of its content and its place, but no text.
   A filter over the corpus drops the digits that occur once.  Of equal runs all
   but the first are repeated.  A run is still open if others share its digit and
   differ from it.
2. Open runs get their text, and the windows of those with one digit are compared
   byte by byte within a task.

A digit with a large share of the corpus would crowd that task.  Its equal runs are
reduced before the first shuffle and spread by content.  When its open runs have
their text, windows that occur once are dropped, what is left of a run is compared
like the runs before, and what is then still open goes window by window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesframe.llm.byte_words import RangeHasher, ranges, text_bytes
from salesframe.llm.common import id_and_text, slices, staged, table, with_id
from salesframe.llm.seen_filters import passes, twice_seen

WINDOW = 100
#: Length of the strings whose smallest hash is a suffix's first digit.
DIGIT = 20
#: Suffixes in a row at most.
LONGEST_RUN = 256
#: Runs with one digit in the whole corpus from which on it is spread by content.
FREQUENT = 50_000
#: A place is a text's mark above this many bits and a byte's number in them.
_START_BITS = 31
#: Columns of a run.  A ``loop`` has its digit at several places and so may repeat itself.
_ROW = "place long, digit long, content long, count long, frequent boolean, loop boolean, again boolean, text binary"
#: What a row needs to be compared: digit, content and place in the corpus.
_ORDER = ["digit", "content", "doc_id", "place"]


def _first_digits(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The start of every whole window, its digit, and where the digit's string lies."""
    none = np.zeros(0, np.int64)
    if len(data) < window:
        return none, none.astype(np.uint64), none
    place = np.arange(len(data) - DIGIT + 1)
    digit = RangeHasher(data)(place, place + DIGIT)
    low = np.uint64((1 << 24) - 1)
    least = (digit & ~low) | (place.astype(np.uint64) & low)
    width, step = window - DIGIT + 1, 1
    while step * 2 <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if width > step:
        least = np.minimum(least[: step - width], least[width - step :])
    sizes = np.maximum(np.diff(offsets) - window + 1, 0)
    starts = ranges(offsets[:-1], sizes)
    at = starts + (((least[starts] & low).astype(np.int64) - starts) & int(low))
    return starts, digit[at], at


def _digits_of(window: int):
    """The digits of all runs, once for each place that gives them."""

    def run(texts: pa.Array) -> np.ndarray:
        _, digit, at = _first_digits(*text_bytes(texts), window)
        return digit[np.flatnonzero(np.diff(at, prepend=-1))] if len(at) else digit

    return run


def _windows_of(window: int):
    """The hashes of all windows in runs that are given with their text."""

    def run(texts: pa.Array) -> np.ndarray:
        data, offsets = text_bytes(texts)
        starts = ranges(offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0))
        return RangeHasher(data)(starts, starts + window)

    return run


def _digests(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    found = b"".join([hashlib.blake2b(raw[a:b], digest_size=8).digest() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)])
    return pa.array(np.frombuffer(found, np.int64))


def _mark(text: bytes) -> int:
    """Tells texts that share an id apart."""
    return int.from_bytes(hashlib.sha256(text).digest()[:4], "little")


def _rows(doc_id: pa.Array, place: np.ndarray, digit: np.ndarray, content: pa.Array, count: np.ndarray, frequent: np.ndarray, loop: np.ndarray, text: list | None = None) -> pa.RecordBatch:
    """Runs to compare.  Of equal ones with a frequent digit, all but the first are
    marked here (``again``)."""
    again, often = np.zeros(len(place), bool), np.flatnonzero(frequent)
    if len(often):
        own = pa.table({"digit": digit, "content": content, "doc_id": doc_id, "place": place}).take(pa.array(often))
        order = pc.sort_indices(own, sort_keys=[(c, "ascending") for c in _ORDER])
        own = own.take(order)
        same = np.logical_and.reduce([pc.equal(own[c][1:], own[c][:-1]).to_numpy() for c in ("digit", "content")])
        again[often[order.to_numpy()[1:][same]]] = True
    columns = [doc_id, pa.array(place), pa.array(digit), content, pa.array(count), pa.array(frequent, pa.bool_()), pa.array(loop, pa.bool_()), pa.array(again)]
    return pa.record_batch([*columns, pa.array(text, pa.binary()) if text else pa.nulls(len(place), pa.binary())], ["doc_id", "place", "digit", "content", "count", "frequent", "loop", "again", "text"])


def _runs(shared, window: int):
    """Runs of neighbouring windows with one digit that occurs more than once."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice, often = shared.value
        for batch in slices(batches, 1 << 20):
            data, offsets = text_bytes(batch.column("text"))
            starts, digit, at = _first_digits(data, offsets, window)
            if not len(starts):
                continue
            # a text may end where the next begins
            row = np.searchsorted(offsets, starts, "right") - 1
            new = np.ones(len(starts), bool)
            new[1:] = (digit[1:] != digit[:-1]) | (row[1:] != row[:-1])
            first = np.flatnonzero(new)
            within = np.arange(len(starts)) - np.repeat(first, np.diff(np.append(first, len(starts))))
            first = np.flatnonzero(within % LONGEST_RUN == 0)
            count = np.diff(np.append(first, len(starts)))
            kept = passes(twice, digit[first])
            first, count = first[kept], count[kept]
            raw = data.tobytes()
            marks = np.array([_mark(raw[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)], np.int64)
            begin, of = starts[first], row[first]
            frequent = passes(often, digit[first]) if len(often) else np.zeros(len(first), bool)
            place = marks[of] << _START_BITS | (begin - offsets[of])
            yield _rows(batch.column("doc_id").take(pa.array(of)), place, digit[first].view(np.int64), _digests(raw, begin, begin + count + window - 1), count, frequent, at[first] != at[first + count - 1])

    return run


def _settled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by _ORDER, those that equal an earlier one (``again``), and
    the first ones of contents that may have more in common with others."""

    def found(rows: pa.RecordBatch, at: np.ndarray, again: bool) -> pa.RecordBatch:
        own = rows.take(pa.array(at))
        own = own.set_column(own.schema.get_field_index("again"), "again", pa.array(np.full(len(at), again)))
        return own.set_column(own.schema.get_field_index("text"), "text", pa.nulls(len(at), pa.binary())) if again else own

    held, shared = None, False
    for batch in batches:
        settled = batch.column("again").to_numpy(zero_copy_only=False)
        if settled.any():
            yield found(batch, np.flatnonzero(settled), True)
            batch = batch.filter(pa.array(~settled))
        if not batch.num_rows:
            continue
        rows = batch if held is None else pa.concat_batches([held, batch])
        digit, content = (rows.column(c).to_numpy() for c in ("digit", "content"))
        new = np.ones(len(digit), bool)
        new[1:] = (digit[1:] != digit[:-1]) | (content[1:] != content[:-1])
        first = np.flatnonzero(new)
        of = pa.array(np.repeat(first, np.diff(np.append(first, len(digit)))))
        # a row that is there twice is not earlier than itself
        own = [pc.equal(rows.column(c), rows.column(c).take(of)).to_numpy(zero_copy_only=False) for c in ("doc_id", "place")]
        yield found(rows, np.flatnonzero(~(own[0] & own[1])), True)
        alike = digit[first[1:]] == digit[first[:-1]]
        still_open = np.append(shared, alike)
        for name in ("loop", "frequent"):
            still_open |= rows.column(name).to_numpy(zero_copy_only=False)[first]
        # the last content may go on in the next batch
        yield found(rows, first[:-1][still_open[:-1] | alike], False)
        held, shared = rows.slice(first[-1], 1), bool(still_open[-1])
    if shared:
        yield found(held, np.zeros(1, np.int64), False)


def _compared(rows: DataFrame) -> DataFrame:
    """``rows`` that are repeated (``again``) or still open, written once."""
    key = F.when(F.col("again"), F.xxhash64("place")).when(F.col("frequent"), F.xxhash64("digit", "content")).otherwise(F.xxhash64("digit"))
    return staged(rows.repartition(key).sortWithinPartitions(*_ORDER).mapInArrow(_settled, rows.schema), "compared-runs")


def _repeated(data: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Which of the windows equal one before them."""
    found = RangeHasher(data)(starts, starts + window)
    _, first, number = np.unique(found, return_index=True, return_inverse=True)
    holder = first[number]
    # eight bytes from every place on
    eight = np.ndarray(max(len(data) - 7, 0), "<u8", data.tobytes(), strides=(1,))
    for step in [*range(0, window - 8, 8), window - 8]:
        if (eight[starts + step] != eight[starts[holder] + step]).any():
            # different windows with one hash
            content = _digests(data.tobytes(), starts, starts + window).to_numpy()
            holder = np.unique(content, return_index=True)[1][np.unique(content, return_inverse=True)[1]]
            break
    return holder != np.arange(len(starts))


def _later_windows(window: int):
    """Windows that an earlier one equals, in runs that come with their text, sorted
    by digit and place.  A digit is compared at once."""

    def compared(rows: pa.RecordBatch) -> pa.RecordBatch:
        own = [pc.equal(rows.column(c)[1:], rows.column(c)[:-1]).to_numpy(zero_copy_only=False) for c in ("doc_id", "place")]
        rows = rows.filter(pa.array(np.append(True, ~(own[0] & own[1]))))
        data, offsets = text_bytes(rows.column("text"))
        each = np.diff(offsets) - window + 1
        starts, of = ranges(offsets[:-1], each), np.repeat(np.arange(len(each)), each)
        later = _repeated(data, starts, window)
        at = np.flatnonzero(later)
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) != 1) | (np.diff(of[at]) != 0)
        first = np.flatnonzero(new)
        count, at = np.diff(np.append(first, len(at))), at[first]
        place = rows.column("place").to_numpy()[of[at]] + starts[at] - offsets[of[at]]
        return pa.record_batch([rows.column("doc_id").take(pa.array(of[at])), pa.array(place), pa.array(count)], ["doc_id", "place", "count"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in slices(batches, 1 << 20):
            rows = batch if held is None else pa.concat_batches([held, batch])
            digit = rows.column("digit").to_numpy()
            # the last digit may go on in the next batch
            end = int(np.searchsorted(digit, digit[-1])) if len(digit) else 0
            if end:
                yield compared(rows.slice(0, end))
            held = rows.slice(end)
        if held is not None and held.num_rows:
            yield compared(held)

    return run


def _with_text(window: int):
    """The text of the runs in the list ``open`` of each document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            of, rows = [], []
            for i, (text, runs) in enumerate(zip(batch.column("text").to_pylist(), batch.column("open").to_pylist(), strict=True)):
                raw = text.encode()
                mark = _mark(raw)
                for r in runs:
                    start = r["place"] & ((1 << _START_BITS) - 1)
                    if r["place"] >> _START_BITS == mark:
                        of.append(i)
                        rows.append((r["place"], r["digit"], r["count"], r["frequent"], r["loop"], raw[start : start + r["count"] + window - 1]))
            place, digit, count, frequent, loop, text = zip(*rows, strict=True) if rows else [()] * 6
            yield _rows(
                batch.column("doc_id").take(pa.array(of, pa.int64())), np.array(place, np.int64), np.array(digit, np.int64),
                pa.array(np.zeros(len(of), np.int64)), np.array(count, np.int64), np.array(frequent, bool), np.array(loop, bool), list(text),
            )

    return run


def _parts(shared, window: int):
    """What is left of each run without its windows that occur once.  Without a
    filter, every single window."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 19):
            data, offsets = text_bytes(batch.column("text"))
            each = np.diff(offsets) - window + 1
            starts = ranges(offsets[:-1], each)
            of = np.repeat(np.arange(len(each)), each)
            if shared is not None:
                kept = passes(shared.value, RangeHasher(data)(starts, starts + window))
                starts, of = starts[kept], of[kept]
            new = np.ones(len(starts), bool)
            if shared is not None:
                new[1:] = (np.diff(starts) != 1) | (of[1:] != of[:-1])
            first = np.flatnonzero(new)
            count = np.diff(np.append(first, len(starts)))
            begin, of, raw = starts[first], of[first], data.tobytes()
            take, ends = pa.array(of), begin + count + window - 1
            text = None if shared is None else [raw[a:b] for a, b in zip(begin.tolist(), ends.tolist(), strict=True)]
            place = batch.column("place").to_numpy()[of] + begin - offsets[of]
            frequent, loop = (batch.column(c).to_numpy(zero_copy_only=False)[of] for c in ("frequent", "loop"))
            yield _rows(batch.column("doc_id").take(take), place, batch.column("digit").to_numpy()[of], _digests(raw, begin, ends), count, frequent, loop, text)

    return run


def _without_repeats(window: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, removed, spans, kept = [], [], [], []
            for text, repeats in zip(batch.column("text").to_pylist(), batch.column("repeats"), strict=True):
                data = np.frombuffer(text.encode(), np.uint8)
                gone = np.zeros(len(data), bool)
                if repeats.is_valid:
                    place, count = (repeats.values.field(c).to_numpy() for c in ("place", "count"))
                    own = place >> _START_BITS == _mark(data.tobytes())
                    start = place[own] & ((1 << _START_BITS) - 1)
                    edges = np.zeros(len(data) + 1, np.int64)
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + count[own] + window - 1, -1)
                    gone = np.cumsum(edges)[:-1] > 0
                sizes.append(len(data))
                removed.append(int(gone.sum()))
                spans.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
                kept.append(data[~gone].tobytes())
            yield pa.record_batch(
                [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return run


def drop_repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every byte covered by a string of ``window`` bytes that also starts
    earlier: in a smaller doc_id, or before it in the same text.

    Returns one row per input row: doc_id, n_bytes, n_removed, n_spans (removed
    stretches) and kept (the remaining bytes, which may split a character).
    Null and short texts have nothing to remove.  Repeated equal rows are one
    document; rows without an id keep all they have and take nothing from others.
    Long texts are read whole, and an empty table gives an empty result.
    """
    docs = id_and_text(docs)
    context = docs.sparkSession.sparkContext
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    filters = twice_seen(docs, _digits_of(window), size * 2 // (window - DIGIT), FREQUENT)
    named = docs.where(F.col("doc_id").isNotNull())
    runs = _compared(named.mapInArrow(_runs(context.broadcast(filters), window), with_id(docs, _ROW)))

    still_open = runs.where("not again").groupBy("doc_id").agg(F.collect_list(F.struct("place", "digit", "count", "frequent", "loop")).alias("open"))
    texts = staged(named.join(still_open, "doc_id").mapInArrow(_with_text(window), with_id(docs, _ROW)), "open-runs")
    few = texts.where("not frequent").repartition("digit").sortWithinPartitions("digit", "doc_id", "place")
    repeats = few.mapInArrow(_later_windows(window), with_id(docs, "place long, count long"))
    settled = runs
    if len(filters[1]):
        many = texts.where("frequent")
        twice, _ = twice_seen(many, _windows_of(window), 4 * (many.agg(F.sum("count")).first()[0] or 0))
        parts = _compared(many.mapInArrow(_parts(context.broadcast(twice), window), with_id(docs, _ROW)))
        single = _compared(parts.where("not again").mapInArrow(_parts(None, window), with_id(docs, _ROW)))
        settled = runs.unionByName(parts).unionByName(single)
    repeats = repeats.unionByName(settled.where("again").select("doc_id", "place", "count"))
    repeats = repeats.groupBy("doc_id").agg(F.collect_list(F.struct("place", "count")).alias("repeats"))
    fields = with_id(docs, "n_bytes long, n_removed long, n_spans long, kept binary")
    return docs.join(repeats, "doc_id", "left").mapInArrow(_without_repeats(window), fields)


def documents_without_repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    kept = drop_repeated_windows(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
