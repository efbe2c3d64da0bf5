"""Packing documents into training sequences by exact-complement hashing.

Documents are tokenised and cut into pieces of at most one sequence.  What
remains to decide depends only on how many pieces have each length, and there
are no more lengths than a sequence has tokens.  So the plan is made on that
small histogram, however large the corpus: starting from the longest length,
an index of the lengths, their pair sums and their triple sums finds
combinations that fill the gap exactly, and each combination is used as often
as its lengths are available.  The rest is packed best fit first.  The pieces
then take their places in parallel: each one's number among the pieces of its
length says which sequence and offset are its own.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesframe.llm.byte_words import ids_by_piece, letters_and_signs
from salesframe.llm.common import id_and_text, slices, staged, table, with_id

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
#: Bytes of text whose words are tokenised together.
CHUNK_BYTES = 24 << 20
#: Words of letters that are encoded in one call.
WORDS_TOGETHER = 1024


@lru_cache(maxsize=2)
def _tokenizer(vocabulary: str) -> tuple[Tokenizer, np.ndarray]:
    """The tokenizer, and which of its ids end a word."""
    loaded = Tokenizer.from_str(vocabulary)
    loaded.no_truncation()
    loaded.no_padding()
    suffix = json.loads(vocabulary)["model"].get("end_of_word_suffix")
    ends_word = np.zeros(max(loaded.get_vocab().values()) + 1, bool)
    if suffix:
        ends_word[[i for token, i in loaded.get_vocab().items() if token.endswith(suffix)]] = True
    return loaded, ends_word


def _library_ids(vocabulary: str):
    """Encodes words, those of letters alone many at a time: each ends in an id
    that only ends of words have.  Where the count differs, each goes alone."""

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tokenizer, ends_word = _tokenizer(vocabulary)
        plain = [i for i, p in enumerate(pieces) if p.isalpha()]
        alone = [i for i, p in enumerate(pieces) if not p.isalpha()]
        groups = [plain[i : i + WORDS_TOGETHER] for i in range(0, len(plain), WORDS_TOGETHER)]
        found, total = [np.zeros(0, np.int64)], 0
        starts, lengths = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        joined = tokenizer.encode_batch_fast([" ".join([pieces[i] for i in g]) for g in groups], add_special_tokens=False)
        for group, encoded in zip(groups, joined, strict=True):
            ids = np.array(encoded.ids, np.int64)
            ends = np.flatnonzero(ends_word[ids]) + 1
            if len(ends) != len(group):
                alone += group
                continue
            lengths[group] = np.diff(ends, prepend=0)
            starts[group] = total + ends - lengths[group]
            found.append(ids)
            total += len(ids)
        each = [e.ids for e in tokenizer.encode_batch_fast([pieces[i] for i in alone], add_special_tokens=False)]
        lengths[alone] = [len(ids) for ids in each]
        starts[alone] = total + np.cumsum(lengths[alone]) - lengths[alone]
        found.append(np.array(list(chain.from_iterable(each)), np.int64))
        return np.concatenate(found), starts, lengths

    return encode


def _pieces(vocabulary: str, capacity: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        task, seen = TaskContext.get().partitionId(), Counter()

        def done(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            rows: list[tuple] = []
            texts = ids_by_piece([b.column("text") for b in held], letters_and_signs, _library_ids(vocabulary), fold_case=True)
            for row, ids in enumerate(texts):
                ids = np.append(ids, SEPARATOR).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append((row, piece, start, len(part), zlib.crc32(part.tobytes()), seen[len(part)]))
                    seen[len(part)] += 1
            columns = list(zip(*rows, strict=True))
            doc_ids = pa.chunked_array([b.column("doc_id") for b in held]).combine_chunks()
            return pa.record_batch(
                [doc_ids.take(pa.array(columns[0])), pa.array(columns[1], pa.int32())]
                + [pa.array(c, pa.int64()) for c in columns[2:]]
                + [pa.array([task] * len(rows), pa.int32())],
                ["doc_id", "piece", "start", "length", "ids_crc32", "nth", "task"],
            )

        held: list[pa.RecordBatch] = []
        for batch in slices(batches, 2 << 20):
            held.append(batch)
            if sum(b.nbytes for b in held) >= CHUNK_BYTES:
                yield done(held)
                held = []
        if any(b.num_rows for b in held):
            yield done(held)

    return run


class _Available:
    """How many pieces of each length are left, with the index of pair sums."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts.copy()
        here = np.flatnonzero(counts)
        self.pair_sum = np.zeros(len(counts), bool)  # sums that a pair may still have
        for a in here:
            sums = a + here
            self.pair_sum[sums[sums < len(counts)]] = True

    def pair(self, total: int, left: np.ndarray) -> tuple[int, ...]:
        if self.pair_sum[total]:
            small = np.arange(1, total // 2 + 1)
            fits = (left[small] > 0) & (left[total - small] > 0)
            if total % 2 == 0:
                fits[-1] = left[total // 2] > 1
            if len(found := np.flatnonzero(fits)):
                return (total - int(small[found[0]]), int(small[found[0]]))
        return ()

    def exactly(self, gap: int, used: Counter) -> tuple[int, ...]:
        """One, two or three lengths that fill ``gap`` exactly, if available."""
        left = self.counts.copy()
        for length, n in used.items():
            left[length] -= n
        if left[gap] > 0:
            return (gap,)
        if found := self.pair(gap, left):
            return found
        third = np.arange(1, gap)
        for c in third[(left[third] > 0) & self.pair_sum[gap - third]][::-1].tolist():
            left[c] -= 1
            if found := self.pair(gap - c, left):
                return (c, *found)
            left[c] += 1
            if not used and not self.pair(gap - c, self.counts):
                self.pair_sum[gap - c] = False
        return ()

    def take(self, combination: Counter) -> int:
        """Use the combination as often as its lengths allow."""
        times = min(int(self.counts[length]) // n for length, n in combination.items())
        for length, n in combination.items():
            self.counts[length] -= times * n
        return times


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Combinations of lengths, each with how many sequences it fills."""
    of_length = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        of_length[length] = n
    plan: list[tuple[Counter, int]] = []
    free, rest = _Available(of_length), np.zeros_like(of_length)
    for length in range(capacity, 0, -1):
        while free.counts[length]:
            own = Counter([length])
            if length < capacity:
                others = free.exactly(capacity - length, own)
                if not others:
                    rest[length], free.counts[length] = free.counts[length], 0
                    break
                own.update(others)
            plan.append((own, free.take(own)))
    free = _Available(rest)
    while free.counts.any():
        own, gap = Counter(), capacity
        while gap:
            left = free.counts[: gap + 1].copy()
            for length, n in own.items():
                if length <= gap:
                    left[length] -= n
            fits = np.flatnonzero(left > 0)
            if not len(fits):
                break
            others = free.exactly(gap, own) if own else ()
            own.update(others or [int(fits[-1])])
            gap = capacity - sum(length * n for length, n in own.items())
        plan.append((own, free.take(own)))
    return plan


def _places(plan: list[tuple[Counter, int]], first: dict[int, int]) -> dict[str, np.ndarray]:
    """The plan as runs of piece numbers: from where, in which sequence and at
    which offset, and how many pieces of the length each sequence takes."""
    runs, sequence, following = [], 0, dict(first)
    for combination, times in plan:
        offset = 0
        for length, n in combination.items():
            runs.append((following[length], sequence, offset, n, length))
            following[length] += times * n
            offset += length * n
        sequence += times
    columns = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    return dict(zip(("number", "sequence", "offset", "each", "length"), columns, strict=True))


def _placed(places: dict[str, np.ndarray]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column("number").to_numpy()
            at = np.searchsorted(places["number"], number, "right") - 1
            turn, place = np.divmod(number - places["number"][at], places["each"][at])
            kept = [n for n in batch.schema.names if n != "number"]
            yield pa.record_batch(
                [batch.column(n) for n in kept]
                + [pa.array(places["sequence"][at] + turn), pa.array(places["offset"][at] + place * places["length"][at])],
                [*kept, "sequence_id", "offset"],
            )

    return run


def pack_documents(docs: DataFrame, vocabulary_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as the
    plan finds.  A document is its ids and a separator; only longer ones are cut.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id, offset.  A null or empty text is a separator alone; repeated
    rows are packed each; null ids pass through; an empty table packs nothing.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    docs = id_and_text(docs)
    fields = "piece int, start long, length long, ids_crc32 long, nth long, task int"
    pieces = staged(docs.mapInArrow(_pieces(vocabulary, capacity), with_id(docs, fields)), "token-pieces")
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = by_task.withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0)))
    # one row for each length, so at most ``capacity`` rows
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    first, total = {}, 0
    for length in sorted(counts):
        first[length] = total
        total += counts[length]
    places = _places(packing_plan(counts, capacity), first)
    starts = F.create_map(*[F.lit(x) for item in (first or {0: 0}).items() for x in item])
    numbered = pieces.join(by_task.drop("n"), ["task", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (starts[F.col("length")] + F.col("earlier") + F.col("nth")).alias("number")
    )
    fields = "piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return numbered.mapInArrow(_placed(places), with_id(docs, fields))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(table(spark, folder, "documents"), path)
