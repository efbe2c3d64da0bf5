"""Exact deduplication by deterministic block naming.

Every text is cut into blocks of fixed size.  The distinct blocks of the
corpus are sorted and numbered; then the numbers of adjacent blocks are
paired, the distinct pairs sorted and numbered, and so on until each document
has one number.  Two documents of equally many blocks get the same number
exactly when their texts are equal, so no hash decides an identity.

Each distinct block crosses the network once per task that holds it, so a text
copied a million times costs no more than its number of tasks.  Documents
fetch the numbers of their blocks by a 128-bit key; the keys are checked to be
free of collisions over the whole corpus before they are used.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.llm.common import id_and_text, slices, staged, table, with_id

BLOCK_BYTES = 4096
#: Keys a task remembers so as to send a repeated block once.
REMEMBERED = 200_000


def _blocks(text: bytes, size: int) -> list[bytes]:
    return [text[i : i + size] for i in range(0, len(text), size)] or [b""]


def _key(block: bytes, salt: int) -> bytes:
    return xxhash.xxh3_128_digest(block, seed=salt)


def _heads(size: int, salt: int):
    """Per document: hash of the normalised text and the keys of its blocks."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            # bytes.lower() changes A-Z only
            texts = [t.encode().lower() for t in batch.column("text").to_pylist()]
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
                    pa.array([[_key(b, salt) for b in _blocks(t, size)] for t in texts], pa.list_(pa.binary())),
                ],
                ["doc_id", "text_sha256", "keys"],
            )

    return run


def _distinct_blocks(size: int, salt: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in slices(batches):
            keys, blocks = [], []
            for text in batch.column("text").to_pylist():
                for block in _blocks(text.encode().lower(), size):
                    if (key := _key(block, salt)) not in seen:
                        seen.add(key)
                        keys.append(key)
                        blocks.append(block)
            if len(seen) > REMEMBERED:
                seen.clear()
            yield pa.record_batch([pa.array(keys, pa.binary()), pa.array(blocks, pa.binary())], ["key", "block"])

    return run


def _numbered(distinct: DataFrame, *order: str) -> DataFrame:
    """An integer name for each row of ``distinct``, in sorted order within
    each partition.  No two rows are equal, so a task that runs again after a
    lost executor gives the same names."""
    return distinct.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def _block_names(docs: DataFrame, size: int, salt: int) -> DataFrame:
    blocks = docs.select("text").mapInArrow(_distinct_blocks(size, salt), "key binary, block binary")
    return staged(_numbered(blocks.distinct(), "block").select("key", "name"), "block-names")


def document_names(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per input row: doc_id, text_sha256 (of the text with A-Z
    lower-cased), n_blocks and name.  Rows agree in (n_blocks, name) exactly
    when their normalised texts are equal."""
    docs = id_and_text(docs)
    salt = 0
    names = _block_names(docs, block_bytes, salt)
    while not names.groupBy("key").count().where("count > 1").isEmpty():
        salt += 1
        names = _block_names(docs, block_bytes, salt)
    heads = docs.mapInArrow(_heads(block_bytes, salt), with_id(docs, "text_sha256 string, keys array<binary>"))
    heads = staged(heads.withColumn("row", F.monotonically_increasing_id()), "document-heads")

    total, longest = heads.agg(F.sum(F.size("keys")), F.max(F.size("keys"))).first()
    total, longest = total or 0, longest or 1
    nodes = heads.select("row", F.size("keys").alias("n_blocks"), F.posexplode("keys").alias("pos", "key"))
    nodes = staged(nodes.join(names, "key").select("row", "n_blocks", "pos", "name"), "named-nodes", total)
    roots = nodes.where("n_blocks = 1").select("row", "n_blocks", "name")
    nodes = nodes.where("n_blocks > 1")
    width = 1
    while width < longest:
        width *= 2
        side = F.col("pos") % 2
        pairs = nodes.groupBy("row", "n_blocks", F.floor(F.col("pos") / 2).alias("pos")).agg(
            F.max(F.when(side == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(side == 1, F.col("name"))), F.lit(-1)).alias("right"),
        )
        pair_names = _numbered(pairs.select("left", "right").distinct(), "left", "right")
        nodes = staged(
            pairs.join(pair_names, ["left", "right"]).select("row", "n_blocks", "pos", "name"), "named-nodes", total
        )
        # a text is named once its blocks fit one node of this width
        roots = roots.unionByName(nodes.where(F.col("n_blocks") <= width).select("row", "n_blocks", "name"))
        nodes = nodes.where(F.col("n_blocks") > width)
    return heads.drop("keys").join(roots, "row").drop("row")


def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z, and keep
    the largest doc_id of each group.

    Returns one row per input row: doc_id, keep_id, group_size, kept,
    text_sha256.  A null text counts as empty; empty texts are equal to each
    other.  Repeated rows count in group_size and are kept or dropped alike.
    A null doc_id stays only if its whole group has none.  An empty table
    gives an empty result.
    """
    named = staged(document_names(docs, block_bytes), "named-documents")
    groups = named.groupBy("n_blocks", "name").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return named.join(groups, ["n_blocks", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    return exact_duplicates(table(spark, folder, "documents"))
