"""Byte-pair encoding and decoding with a pair occurrence index.

A task splits its texts into words and gives each distinct word a number.  The
words' bytes are laid out in one array of symbols, and an index maps each
adjacent pair that has a merge rank to all positions where it occurs.  The
active ranks are applied in ascending order: all occurrences of a pair merge
at once, and the lists of the neighbouring pairs are updated.  Texts are then
put together from their words' ids.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from salesframe.llm.byte_words import ids_by_piece, ranges, spaced_words
from salesframe.llm.common import id_and_text, slices, table, with_id

#: Unicode white space as the tokenizer files mean it by \s.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: Word split of byte-level tokenizer files.
WORD = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
#: Bytes of text whose words share one index.
INDEXED_BYTES = 24 << 20


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class PairIndexEncoder:
    """Encodes words of a byte-level vocabulary file given as JSON text."""

    def __init__(self, vocabulary: str):
        loaded = json.loads(vocabulary)
        ids, symbols = loaded["model"]["vocab"], byte_symbols()
        self.special = {x["content"]: x["id"] for x in loaded["added_tokens"]}
        size = max([*ids.values(), *self.special.values()]) + 1
        spelled = [b""] * size
        for token, i in ids.items():
            spelled[i] = bytes(symbols[c] for c in token)
        for token, i in self.special.items():
            spelled[i] = token.encode()
        self.spelling = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelled_length = np.array([len(s) for s in spelled], np.int64)
        self.spelled_start = np.cumsum(self.spelled_length) - self.spelled_length
        self.byte_id = np.zeros(256, np.int64)
        for c, b in symbols.items():
            self.byte_id[b] = ids[c]
        merges = [m if isinstance(m, list) else m.split(" ") for m in loaded["model"]["merges"]]
        self.left = np.array([ids[a] for a, _ in merges], np.int64)
        self.right = np.array([ids[b] for _, b in merges], np.int64)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self.size = size
        pairs = self.left * size + self.right
        self.rank_of = np.argsort(pairs)
        self.pairs = pairs[self.rank_of]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, -1 if it has none."""
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.rank_of[at], -1)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after another, and each word's number of ids."""
        lengths = np.array([len(w) for w in words], np.int64)
        token = self.byte_id[np.frombuffer(b"".join(words), np.uint8)]
        n = len(token)
        if not n:
            return token, lengths
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        ends = np.cumsum(lengths)[lengths > 0]
        after[ends - 1] = -1
        before[np.concatenate([[0], ends[:-1]])] = -1
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(positions: np.ndarray) -> None:
            ranks = self._ranks(token[positions], token[after[positions]])
            positions, ranks = positions[ranks >= 0], ranks[ranks >= 0]
            order = np.argsort(ranks, kind="stable")
            positions, ranks = positions[order], ranks[order]
            cuts = np.flatnonzero(np.diff(ranks)) + 1
            for rank, part in zip(ranks[np.concatenate([[0], cuts])].tolist() if len(ranks) else [], np.split(positions, cuts), strict=False):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(part)

        add(np.flatnonzero(after >= 0))
        while active:
            rank = heapq.heappop(active)
            found = index.pop(rank)
            at = np.unique(np.concatenate(found)) if len(found) > 1 else np.sort(found[0])
            a, b = self.left[rank], self.right[rank]
            following = after[at]
            at = at[(token[at] == a) & (following >= 0) & (token[following] == b)]
            if a == b and len(at) > 1:  # in a run of one symbol, pairs form from the left
                free, chosen = -1, []
                for p in at.tolist():
                    if p != free:
                        chosen.append(p)
                        free = int(after[p])
                at = np.array(chosen, np.int64)
            if not len(at):
                continue
            gone = after[at]
            token[at], token[gone] = self.merged[rank], -1
            beyond = after[gone]
            after[at] = beyond
            before[beyond[beyond >= 0]] = at[beyond >= 0]
            earlier = before[at]
            add(np.unique(np.concatenate([earlier[earlier >= 0], at[beyond >= 0]])))
        word = np.repeat(np.arange(len(words)), lengths)[token >= 0]
        return token[token >= 0], np.bincount(word, minlength=len(words))

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` spell."""
        spelled = self.spelling[ranges(self.spelled_start[ids], self.spelled_length[ids])]
        return spelled.tobytes().decode(errors="replace")


class _Numbers(dict):
    """Numbers for new keys, in order of appearance."""

    def __missing__(self, key):
        number = self[key] = len(self)
        return number


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> PairIndexEncoder:
    return PairIndexEncoder(vocabulary)


def _split(piece: str, special: dict[str, int]) -> list:
    """The piece's words; a special token's text in it is that token, marked as
    a tuple."""
    if not any(s in piece for s in special):
        return WORD.findall(piece)
    marks = "|".join(map(regex.escape, sorted(special, key=len, reverse=True)))
    found: list = []
    for part in regex.split(f"({marks})", piece):
        found += [(part,)] if part in special else WORD.findall(part)
    return found


def encode_pieces(encoder: PairIndexEncoder, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids of the pieces, and where those of each piece start and how many
    they are."""
    numbers = _Numbers()
    split = [[numbers[w] for w in _split(p, encoder.special)] for p in pieces]
    ids, lengths = encoder.encode([b"" if isinstance(w, tuple) else w.encode() for w in numbers])
    starts = np.cumsum(lengths) - lengths
    for word, number in numbers.items():
        if isinstance(word, tuple):
            starts[number], lengths[number] = len(ids), 1
            ids = np.append(ids, encoder.special[word[0]])
    sizes = np.array([len(s) for s in split], np.int64)
    flat = np.fromiter((n for s in split for n in s), np.int64, int(sizes.sum()))
    ids = ids[ranges(starts[flat], lengths[flat])]
    of_piece = np.bincount(np.repeat(np.arange(len(pieces)), sizes), lengths[flat], len(pieces)).astype(np.int64)
    return ids, np.cumsum(of_piece) - of_piece, of_piece


def encode_column(encoder: PairIndexEncoder, columns: list[pa.Array]) -> Iterator[np.ndarray]:
    """The ids of every text of the columns, with one pair index for all."""
    return ids_by_piece(columns, spaced_words, lambda pieces: encode_pieces(encoder, pieces))


def _round_trips(vocabulary: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)

        def done(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts, hashes, decoded = [], [], []
            for ids in encode_column(encoder, [b.column("text") for b in held]):
                counts.append(len(ids))
                hashes.append(hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest())
                decoded.append(hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
            doc_ids = pa.chunked_array([b.column("doc_id") for b in held]).combine_chunks()
            yield pa.record_batch(
                [doc_ids, pa.array(counts, pa.int64()), pa.array(hashes, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

        held: list[pa.RecordBatch] = []
        for batch in slices(batches, 2 << 20):
            held.append(batch)
            if sum(b.nbytes for b in held) >= INDEXED_BYTES:
                yield from done(held)
                held = []
        if held:
            yield from done(held)

    return run


def token_round_trips(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Encode every whole text with the byte-level vocabulary file and decode
    the ids again.

    Returns one row per input row: doc_id, n_tokens, ids_sha256 (ids as
    little-endian unsigned 32-bit integers) and decoded_sha256 (decoded text
    in UTF-8).  A null text counts as empty and has no tokens; repeated rows
    and null ids pass through; an empty table gives an empty result.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    docs = id_and_text(docs)
    return docs.mapInArrow(_round_trips(vocabulary), with_id(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string"))


def document_token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_round_trips(table(spark, folder, "documents"), path)
