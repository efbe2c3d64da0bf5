"""Words and substrings of many texts at once, as NumPy arrays of byte positions.

The texts of an Arrow batch lie in one buffer.  A prefix sum of hashed bytes
gives the 64-bit hash of any byte range of it in a few operations, so word,
shingle and window hashes need no Python object for each word.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])

_IS_LETTER = np.array([chr(c).isalpha() and c < 128 for c in range(256)])
_IS_SIGN = np.isin(np.arange(256), list(string.punctuation.replace("'", "").replace("|", "").encode()))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every range, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins, with the end last."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(at) or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS["up"]) < size:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(max(size, 1 << 20), base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps)
    return _POWERS["up"], _POWERS["down"]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the differences between hashes over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class RangeHasher:
    """Hashes of byte ranges of one buffer; equal ranges have equal hashes."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        up, self.down = _powers(len(data) + 1)
        codes = _BYTE[_LOWER] if fold_case else _BYTE
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * up[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        return mixed(found + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray, is_gap: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each maximal run without ASCII white space, or without
    the bytes that ``is_gap`` marks, none of which crosses a text's end, and the
    number of words of each text."""
    solid = ~is_gap[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts] = solid[cuts]
    last[cuts - 1] = solid[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def letters_and_signs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``words``, but also cut where an ASCII letter meets an ASCII sign.
    Apostrophes and bars stay with their letters: they are parts of short forms
    and of the names of special tokens."""
    starts, ends, _ = words(data, offsets)
    letter, sign = _IS_LETTER[data], _IS_SIGN[data]
    cuts = np.flatnonzero((letter[1:] & sign[:-1]) | (sign[1:] & letter[:-1])) + 1
    first = np.zeros(len(data) + 1, bool)
    last = first.copy()
    first[starts] = first[cuts] = last[ends] = last[cuts] = True
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last), np.diff(np.searchsorted(starts, offsets))


def spaced_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces that cover each text: white space with the word after it.  A new
    piece begins at white space after an ASCII or two-byte letter or sign, so no run
    of white space is ever cut.  Returns start, end and pieces of each text."""
    space = IS_SPACE[data]
    before = np.concatenate([[0], data[:-1]]).astype(np.uint8)
    lead = np.concatenate([[0, 0], data[:-2]]).astype(np.uint8)[: len(data)]
    first = space & np.where(before < 0x80, ~IS_SPACE[before], (lead >= 0xC3) & (lead < 0xE0))
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(first)
    return starts, np.append(starts[1:], len(data)), np.diff(np.searchsorted(starts, offsets))


def numbered(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """A number for each of the byte ranges, which follow one another without
    overlap, and the contents that the numbers stand for.  Equal numbers mean equal bytes."""
    edges = np.stack([starts, ends], 1).ravel().astype(np.int64)
    if not len(edges):
        return np.zeros(0, np.int64), pa.array([], pa.large_binary())
    # the gaps between ranges are numbered with them
    pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)])
    found = pieces.dictionary_encode()
    return found.indices.to_numpy()[::2].astype(np.int64), found.dictionary


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


#: Bytes of a word up to which a range hash tells all patterns apart well.
_LONG_WORD = 64


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of words, A-Z in lower case.  Sums of powers cannot tell some
    regular patterns of a thousand letters apart, so long words get a digest."""
    found = RangeHasher(data, fold_case=True)(starts, ends)
    for i in np.flatnonzero(ends - starts > _LONG_WORD).tolist():
        digest = hashlib.blake2b(lowered(data[starts[i] : ends[i]]).tobytes(), digest_size=8).digest()
        found[i] = np.frombuffer(digest, np.uint64)[0]
    return found


def ids_by_piece(
    columns: list[pa.Array],
    split: Callable,
    encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray, np.ndarray]],
    fold_case: bool = False,
) -> Iterator[np.ndarray]:
    """The token ids of every text, encoding each distinct piece once.

    ``split`` cuts the texts into pieces that tokenise independently.
    ``encode`` returns all ids of a list of pieces, and where those of each
    piece start and how many they are.
    """
    spelled: dict[bytes, int] = {}
    pieces, counts = [], []
    for column in columns:
        data, offsets = text_bytes(column)
        starts, ends, each = split(data, offsets)
        # names of special tokens count only as they are written
        fold = fold_case and b"<|" not in data.tobytes()
        own, contents = numbered(lowered(data) if fold else data, starts, ends)
        shared = np.fromiter((spelled.setdefault(c, len(spelled)) for c in contents.to_pylist()), np.int64, len(contents))
        pieces.append(shared[own])
        counts.append(each)
    ids, starts, lengths = encode([c.decode() for c in spelled])
    for piece, each in zip(pieces, counts, strict=True):
        done = 0
        for n in each.tolist():
            own = piece[done : done + n]
            done += n
            yield ids[ranges(starts[own], lengths[own])]
