"""Line deduplication with two Bloom filters.

Each task enters the keys of its lines in a filter of keys seen in one document
and one of keys seen in two.  Merged over the corpus, the second filter holds
every key that two documents share, so only lines it suspects cross the network
to be counted exactly; all others are never sent.  The filters' size follows
the input up to a fixed bound.  Beyond it more lines are suspected and sent,
but the result stays the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.llm.byte_words import RangeHasher, text_bytes, words
from salesframe.llm.common import id_and_text, slices, staged, table, with_id
from salesframe.llm.seen_filters import passes, twice_seen

BLANKS = " \t\n\v\f\r"
MIN_LENGTH = 20
MIN_DOCUMENTS = 3
#: Bytes of text for each long line, for the size of the filters.
LINE_BYTES = 200
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TO_LOWER = str.maketrans(_UPPER, _UPPER.lower())


def line_key(line: str) -> str:
    return line.strip(BLANKS).translate(_TO_LOWER) if not line.isascii() else line.strip(BLANKS).lower()


@dataclass(frozen=True)
class _LongLines:
    """The lines of a batch of texts whose keys are long enough: the text of each,
    its number there, where its key lies, and the key's hash."""

    data: np.ndarray
    row: np.ndarray
    number: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, min_length: int) -> _LongLines:
        data, offsets = text_bytes(texts)
        start, end, each = words(data, offsets)
        breaks = np.concatenate([[0], np.cumsum(data == ord("\n"))])
        letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        row, number = np.repeat(np.arange(len(each)), each), breaks[start]
        new = np.ones(len(start) + 1, bool)
        new[1:-1] = (np.diff(row) != 0) | (np.diff(number) != 0)
        cuts = np.flatnonzero(new)
        # a key goes from its line's first word to its last
        first, start, end = cuts[:-1], start[cuts[:-1]], end[cuts[1:] - 1]
        long = letters[end] - letters[start] >= min_length
        first, start, end = first[long], start[long], end[long]
        row = row[first]
        found = RangeHasher(data, fold_case=True)(start, end)
        return cls(data, row, number[first] - breaks[offsets[row]], start, end, found)

    def suspected(self, twice: np.ndarray) -> list[tuple[int, int, str]]:
        """Text, line number and key of the lines that the filter suspects."""
        at, raw = np.flatnonzero(passes(twice, self.hash)), self.data.tobytes()
        places = zip(*(x[at].tolist() for x in (self.row, self.number, self.start, self.end)), strict=True)
        return [(row, number, line_key(raw[a:b].decode())) for row, number, a, b in places]


def _line_hashes(min_length: int):
    """Of the long lines of each text, once for each text."""

    def run(texts: pa.Array) -> np.ndarray:
        lines = _LongLines.of(texts, min_length)
        order = np.lexsort((lines.hash, lines.row))
        found, row = lines.hash[order], lines.row[order]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
        return found[new]

    return run


def _suspects(shared, min_length: int):
    """Keys that the filter suspects, once for each text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines = _LongLines.of(batch.column("text"), min_length)
            found = list(dict.fromkeys((row, key) for row, _, key in lines.suspected(shared.value)))
            rows = pa.array([row for row, _ in found], pa.int64())
            yield pa.record_batch([batch.column("doc_id").take(rows), pa.array([key for _, key in found], pa.string())], ["doc_id", "line"])

    return run


def _digest(key: str) -> bytes:
    return hashlib.md5(key.encode(), usedforsecurity=False).digest()


def _without_lines(shared, min_length: int):
    """Texts without the lines in their ``drop``.  Only suspected lines can be."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            drop = [set(d or ()) for d in batch.column("drop").to_pylist()]
            gone: dict[int, set[int]] = {}
            for row, number, key in _LongLines.of(batch.column("text"), min_length).suspected(shared.value):
                if drop[row] and _digest(key) in drop[row]:
                    gone.setdefault(row, set()).add(number)
            lines = [t.count("\n") + 1 for t in texts]
            for row, numbers in gone.items():
                texts[row] = "\n".join([x for i, x in enumerate(texts[row].split("\n")) if i not in numbers])
            dropped = [len(gone.get(row, ())) for row in range(len(texts))]
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64()), pa.array(texts, pa.string())],
                ["doc_id", "n_lines", "n_dropped", "text"],
            )

    return run


def drop_repeated_lines(docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Drop lines that ``min_documents`` documents share, except in the largest
    doc_id that has them.  Lines are compared without blanks at their ends and
    with A-Z lower-cased, and only if they then have ``min_length`` characters.

    Returns one row per input row: doc_id, n_lines, n_dropped, text (the lines
    kept).  A null or empty text is one empty line.  Rows of one doc_id count as
    one document; rows without an id count as none and keep all their lines.
    """
    docs = id_and_text(docs)
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    twice, _ = twice_seen(docs, _line_hashes(min_length), size // LINE_BYTES)
    shared = docs.sparkSession.sparkContext.broadcast(twice)
    own = docs.where(F.col("doc_id").isNotNull())
    suspects = own.mapInArrow(_suspects(shared, min_length), with_id(docs, "line string"))
    suspects = staged(suspects.distinct(), "suspected-lines")
    repeated = suspects.groupBy("line").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
    repeated = repeated.where(F.col("n") >= min_documents)
    gone = suspects.join(repeated, "line").where("doc_id <> keeper").select("doc_id", F.unhex(F.md5("line")).alias("line"))
    gone = gone.groupBy("doc_id").agg(F.collect_list("line").alias("drop"))
    return docs.join(gone, "doc_id", "left").mapInArrow(
        _without_lines(shared, min_length), with_id(docs, "n_lines long, n_dropped long, text string")
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    kept = drop_repeated_lines(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
