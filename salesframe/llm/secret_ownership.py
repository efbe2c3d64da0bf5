"""Secret scanning with corpus-wide ownership frequency.

Fixed patterns find passwords and tokens in assignments, cloud access keys and
long hexadecimal strings.  They are always reported.  Other long tokens that
mix letters and digits may be secrets too, or examples that everybody copies.
The corpus tells them apart: each candidate's hash is counted over distinct
repositories and owners.  One that several owners share is a copied example;
one that stays with its owner and looks random is reported as live.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.llm.common import slices, staged, table, with_id

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
OTHER = re.compile(r"[A-Za-z0-9_-]{20,}")
#: Reported kinds in the order in which spans of equal start are listed.
KINDS = ("assign", "access", "hex", "live")
NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
#: Owners from which on a candidate counts as a copied example.
SHARED_OWNERS = 3
#: Repositories from which on it is one even if they belong to few owners.
SHARED_REPOSITORIES = 100
#: Bits per character of a token that looks random.
RANDOM_BITS = 3.5
MASK = "[SECRET]"


def _runs(letters: str, length: int) -> tuple[bytes, bytes]:
    """A translation that marks ``letters``, and the mark of a long run: finding
    it in the translated text is much faster than the pattern itself."""
    return bytes(49 if chr(b) in letters else 32 for b in range(256)), b"1" * length


_DIGITS = "0123456789"
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_HEX_RUN = _runs(_DIGITS + "abcdef", 24)
_OTHER_RUN = _runs(_DIGITS + _LETTERS + _LETTERS.upper() + "_-", 20)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the fixed patterns find, in code points."""
    raw = text.encode()
    found: list[tuple[int, int, int]] = []
    low = raw.lower()
    if any(name in low for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if b"AKIA" in raw:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    if _HEX_RUN[1] in raw.translate(_HEX_RUN[0]):
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def looks_random(token: str) -> bool:
    """Letters and several digits, spread widely."""
    digits = sum(map(token.count, _DIGITS))
    if digits < 3 or digits == len(token) - token.count("-") - token.count("_"):
        return False
    return -sum(n / len(token) * math.log2(n / len(token)) for n in Counter(token).values()) >= RANDOM_BITS


def other_candidates(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, str]]:
    """(start, end, hash) of random-looking tokens outside the base spans."""
    if _OTHER_RUN[1] not in text.encode().translate(_OTHER_RUN[0]):
        return []
    return [
        (m.start(), m.end(), hashlib.sha256(m[0].encode()).hexdigest())
        for m in OTHER.finditer(text)
        if looks_random(m[0]) and not any(s < m.end() and m.start() < e for s, _, e in base)
    ]


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


_SCANNED = pa.schema(
    [
        ("mark", pa.string()), ("n_assign", pa.int64()), ("n_access", pa.int64()), ("n_hex", pa.int64()), ("base_sha256", pa.string()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))),
        ("others", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("hash", pa.string())]))),
    ]
)
_SCANNED_DDL = (
    "mark string, n_assign long, n_access long, n_hex long, base_sha256 string, spans array<struct<start:long,kind:int,end:long>>, "
    "others array<struct<start:long,end:long,hash:string>>, owner string, repository string"
)


def _mark(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:32]


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = []
        for text in batch.column("text").to_pylist():
            base = base_spans(text)
            kinds = Counter(kind for _, kind, _ in base)
            rows.append(
                {
                    "mark": _mark(text), "n_assign": kinds[0], "n_access": kinds[1], "n_hex": kinds[2],
                    "base_sha256": hashlib.sha256(written(base).encode()).hexdigest(),
                    "spans": [{"start": s, "kind": k, "end": e} for s, k, e in base],
                    "others": [{"start": s, "end": e, "hash": h} for s, e, h in other_candidates(text, base)],
                }
            )
        scanned = pa.RecordBatch.from_pylist(rows, schema=_SCANNED)
        yield pa.record_batch(
            [batch.column("doc_id"), *scanned.columns, batch.column("owner"), batch.column("repository")],
            ["doc_id", *_SCANNED.names, "owner", "repository"],
        )


def candidate_owners(candidates: DataFrame) -> DataFrame:
    """Distinct owners and repositories of each candidate hash.  Copies are
    reduced to distinct pairs before they meet, so a token copied everywhere
    does not gather its rows in one task."""
    owners = candidates.select("hash", "owner").distinct().groupBy("hash").agg(F.count("*").alias("n_owners"))
    places = candidates.select("hash", "repository").distinct().groupBy("hash").agg(F.count("*").alias("n_repositories"))
    return owners.join(places, "hash")


def _found(docs: DataFrame, owner: str, repository: str) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit("")).alias("text")
    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((owner, "owner"), (repository, "repository"))]
    docs = docs.select("doc_id", text, *named)
    scanned = docs.mapInArrow(_scan, with_id(docs, _SCANNED_DDL)).withColumn("row", F.monotonically_increasing_id())
    scanned = staged(scanned, "secret-candidates")
    candidates = scanned.select("row", "owner", "repository", F.inline("others"))
    own = (F.col("n_owners") < SHARED_OWNERS) & (F.col("n_repositories") < SHARED_REPOSITORIES)
    live = candidates.join(candidate_owners(candidates).where(own), "hash")
    live = live.groupBy("row").agg(F.collect_list(F.struct("start", F.lit(3).alias("kind"), "end")).alias("live"))
    every = F.array_sort(F.concat("spans", F.coalesce("live", F.array().cast("array<struct<start:long,kind:int,end:long>>"))))
    return scanned.join(live, "row", "left").withColumn("spans", every)


def secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """Find secrets in every whole text.

    Returns one row per input row: doc_id, n_assign, n_access, n_hex,
    base_sha256 (of the fixed patterns' spans) and spans (all of them, with
    the live tokens that the corpus adds), as kind:start:end in code points.
    A null or empty text has none; rows without an owner count as one owner;
    repeated rows and null ids pass through; an empty table gives an empty result.
    """
    kind = F.create_map(*[F.lit(x) for item in enumerate(KINDS) for x in item])
    spans = F.transform("spans", lambda s: F.concat_ws(":", kind[s["kind"]], s["start"].cast("string"), s["end"].cast("string")))
    return _found(docs, owner, repository).select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", F.array_join(spans, ",").alias("spans")
    )


def masked(text: str | None, spans: list | None) -> str | None:
    """``text`` with each span, or overlapping spans together, replaced."""
    if text is None or not spans:
        return text
    parts, done = [], 0
    for start, _, end in sorted(tuple(s) for s in spans):
        if start >= done:
            parts += [text[done:start], MASK]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """``docs`` with every reported secret in ``text`` replaced by a mark; all
    other rows and columns stay as they are."""
    found = _found(docs, owner, repository).where(F.size("spans") > 0)
    found = found.select(F.col("doc_id").alias("_id"), F.col("mark").alias("_mark"), F.col("spans").alias("_spans"))
    found = found.dropDuplicates(["_id", "_mark"])
    mark = F.substring(F.sha2(F.coalesce(docs["text"], F.lit("")), 256), 1, 32)
    joined = docs.join(found, docs["doc_id"].eqNullSafe(found["_id"]) & (mark == found["_mark"]), "left")
    replace = F.udf(lambda text, spans: masked(text, spans), "string")
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(replace("text", "_spans"))
    return joined.withColumn("text", text).select(*docs.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    return secrets(table(spark, folder, "documents"))
