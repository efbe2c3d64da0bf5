"""Near-duplicate detection with an LSH forest.

Each document becomes the set of its word shingles and a signature of minimum
hashes.  Every tree of the forest sorts all signatures by its own sequence of
hashes.  Documents next to each other in such an order share the longest prefix
there is, so the depth at which two documents meet adapts to how crowded their
region is; neighbours that share at least the first few hashes are candidates.
With TREES orders, two documents of the threshold's similarity 0.8 fail to
share a prefix in every tree with a chance of three in a million.

Equal sets are collapsed before the forest, so exact copies cost one entry.
Candidates are confirmed on the full sets: first each document's most similar
one, then those that would still join two components.

Where more documents share a least prefix than neighbours are looked at, those
that are not joined by then meet by their rarest shingles: two sets similar
enough share at least one of them.  So a text with many variants that are less
like each other finds every one, and variants that only share their template's
common wording never meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesframe.llm.byte_words import mixed, text_bytes, word_hashes, words
from salesframe.llm.common import id_and_text, slices, staged, table, with_id
from salesframe.llm.components import connected_components, tree_roots

TREES = 24
#: Hashes that candidates must share at least, and by which neighbours are sorted.
LEAST_DEPTH, DEPTH = 4, 8
#: Following documents in a tree's order that are looked at first.
NEIGHBOURS = 3
HASHES = TREES * LEAST_DEPTH
#: Shingle sets, or pairs to compare, in a file.
SETS_A_FILE = 20_000
#: Sets with a rare shingle in common that meet as many others in one task.
BLOCK_SETS = 4096
#: Sizes that differ by less than this factor may share a step.
SIZE_STEP = 1.1
#: Standard deviations by which a candidate's estimate may miss the threshold.
SLACK = 4
_FACTORS = np.random.default_rng(11).integers(0, 2**31, HASHES, np.uint64).astype(np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles of ``size`` words.  A
    text of fewer words is one shingle; one without words has none."""
    data, offsets = text_bytes(column)
    starts, ends, each = words(data, offsets)
    word = word_hashes(data, starts, ends)
    found, done = [], 0
    for n in each.tolist():
        own = word[done : done + n]
        done += n
        width = min(size, n)
        shingle = np.full(n - width + 1 if n else 0, width, np.uint64)
        for i in range(width):
            shingle = shingle * np.uint64(0x100000001B3) + own[i : n - width + 1 + i]
        found.append(np.unique(mixed(shingle)))
    return found


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """16 bits of each of HASHES minimum hashes, for sets that are not empty."""
    if not sets:
        return np.zeros((0, HASHES), np.uint16)
    flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    found = np.empty((len(sets), HASHES), np.uint16)
    for i, factor in enumerate(_FACTORS):
        # the upper half of a minimum is nearly always zero
        found[:, i] = mixed(np.minimum.reduceat(flat * factor, starts).astype(np.uint64)).astype(np.uint16)
    return found


def _describe(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"), size)
            signed = iter(signatures([s for s in sets if len(s)]))
            yield pa.record_batch(
                [
                    batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.sha256(s.tobytes()).digest()[:16] if len(s) else None for s in sets], pa.binary()),
                    pa.array([next(signed).tobytes() if len(s) else None for s in sets], pa.binary()),
                ],
                ["doc_id", "n_shingles", "content", "signature"],
            )

    return run


def _planted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each signature's place in every tree: the least prefix, and what follows."""
    for batch in slices(batches):
        signed = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, HASHES)
        for tree in range(TREES):
            order = (np.arange(DEPTH) + tree * LEAST_DEPTH) % HASHES
            places = np.ascontiguousarray(signed[:, order]).view(np.int64)
            yield pa.record_batch(
                [pa.array(np.full(len(signed), tree, np.int32)), pa.array(places[:, 0]), pa.array(places[:, 1]), batch.column("node")],
                ["tree", "prefix", "rest", "node"],
            )


def _neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of documents near each other in a tree that share its least prefix."""
    held = np.zeros((3, 0), np.int64)
    for batch in batches:
        rows = np.stack([batch.column(n).to_numpy().astype(np.int64) for n in ("tree", "prefix", "node")])
        rows = np.concatenate([held, rows], 1)
        for step in range(1, NEIGHBOURS + 1):
            a, b = rows[:, :-step], rows[:, step:]
            near = (a[:2] == b[:2]).all(0)
            near[: max(0, held.shape[1] - step)] = False
            a, b = a[2, near], b[2, near]
            yield pa.record_batch([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
        held = rows[:, -NEIGHBOURS:]


def _estimated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        one, two = (np.frombuffer(b"".join(batch.column(n).to_pylist()), np.uint16).reshape(-1, HASHES) for n in ("of_a", "of_b"))
        yield pa.record_batch([batch.column("a"), batch.column("b"), pa.array((one == two).mean(1))], ["a", "b", "likeness"])


def _places(nodes: DataFrame) -> DataFrame:
    return nodes.select("node", "signature").mapInArrow(_planted, "tree int, prefix long, rest long, node long")


def likely(pairs: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """The ``pairs`` (a, b) whose signatures do not rule the threshold out, with
    their likeness."""
    of = lambda side: nodes.select(F.col("node").alias(side), F.col("signature").alias(f"of_{side}"))
    estimated = pairs.join(of("a"), "a").join(of("b"), "b").mapInArrow(_estimated, "a long, b long, likeness double")
    return estimated.where(F.col("likeness") >= threshold - SLACK * (threshold * (1 - threshold) / HASHES) ** 0.5)


def candidates(nodes: DataFrame, threshold: float) -> DataFrame:
    """Likely pairs of ``nodes`` (node, signature) that the forest brings together."""
    order = ["tree", "prefix", "rest", "node"]
    # the whole order is the partitioning key, so a crowded region spreads over tasks
    sorted_trees = _places(nodes).repartitionByRange(*order).sortWithinPartitions(*order)
    return likely(sorted_trees.mapInArrow(_neighbours, "a long, b long").distinct(), nodes, threshold)


def _sets(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [s.tobytes() for s in shingle_sets(batch.column("text"), size)]
            content = [hashlib.sha256(s).digest()[:16] for s in sets]
            yield pa.record_batch([pa.array(content, pa.binary()), pa.array(sets, pa.binary())], ["content", "shingles"])

    return run


def _linked(percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            linked = []
            for one, two in zip(batch.column("of_a"), batch.column("of_b"), strict=True):
                one, two = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, two))
                shared = len(np.intersect1d(one, two, assume_unique=True))
                linked.append(100 * shared >= percent * (len(one) + len(two) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def crowded(nodes: DataFrame) -> DataFrame:
    """(node, root) of those ``nodes`` (node, root, signature) that share a least
    prefix with more than their neighbours, where not all have one root."""
    region = ["tree", "prefix"]
    rows = _places(nodes).drop("rest").join(nodes.select("node", "root"), "node")
    mixed = rows.groupBy(*region).agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
    mixed = mixed.where((F.col("n") > NEIGHBOURS + 1) & (F.col("low") < F.col("high")))
    return rows.join(mixed.select(*region), region, "left_semi").select("node", "root").distinct()


def _occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = [np.frombuffer(x.as_buffer(), np.int64) for x in batch.column("shingles")]
        sizes = np.array([len(s) for s in sets])
        node, root = (np.repeat(batch.column(n).to_numpy(), sizes) for n in ("node", "root"))
        yield pa.record_batch(
            [pa.array(np.concatenate(sets)), pa.array(node), pa.array(root), pa.array(np.repeat(sizes, sizes))], ["shingle", "node", "root", "size"]
        )


def rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The shingles by which ``sets`` (node, root, shingles) of different roots
    have to meet, as (shingle, node, root, size, least, most).

    All shingles have one order, from rare to frequent.  If a shingle is the
    first that two sets share, both have all their common ones from there on.
    Sets of sizes n and m overlap enough with percent * (n + m) / (100 + percent)
    common shingles, so what is left of a set from a shingle on limits the size
    of the partner it can meet there to ``least`` ... ``most``.
    """
    found = sets.mapInArrow(_occurrences, "shingle long, node long, root long, size long")
    # a shingle of one root cannot link two, and so counts as rarest
    times = found.groupBy("shingle").agg(F.count("*").alias("times"), F.min("root").alias("low"), F.max("root").alias("high"))
    times = times.where("low < high").select("shingle", "times")
    left = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("times"), F.desc("shingle"))).cast("long")
    ranked = found.join(times, "shingle").withColumn("left", left)
    most = F.expr(f"left * {100 + percent} div {percent} - size")
    least = F.expr(f"(size * {percent} + 99) div 100")
    return ranked.select("shingle", "node", "root", "size", least.alias("least"), most.alias("most")).where("most >= least")


def meetings(rare: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) with their roots, for sets of different roots that
    can meet at one of their ``rare`` shingles.

    The larger set asks for the sizes that it can meet, in steps.  Where many
    sets have a shingle and a step in common, both sides are cut into blocks,
    and each task gets one block of either.
    """
    step = lambda size: F.floor(F.log(size.cast("double")) / F.log(F.lit(SIZE_STEP))).cast("int")
    asked = rare.where("least <= size").withColumn("step", F.explode(F.sequence(step(F.col("least")), step(F.least("most", "size")))))
    met = rare.where("most >= size").withColumn("step", step(F.col("size")))
    rows = asked.withColumn("asks", F.lit(True)).unionByName(met.withColumn("asks", F.lit(False)))
    place = ["shingle", "step"]
    blocks = lambda own: F.ceil(F.count_if(own) / BLOCK_SETS).cast("int")
    crowds = rows.groupBy(*place).agg(
        blocks(F.col("asks")).alias("n_i"), blocks(~F.col("asks")).alias("n_j"), F.min("root").alias("low"), F.max("root").alias("high")
    )
    rows = rows.join(crowds.where("n_i > 0 and n_j > 0 and low < high").drop("low", "high"), place)
    own = lambda n: F.pmod(F.hash("node"), n)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    sides = {
        "b": rows.where("asks").withColumn("i", own("n_i")).withColumn("j", every("n_j")),
        "a": rows.where("not asks").withColumn("j", own("n_j")).withColumn("i", every("n_i")),
    }
    of = lambda x: sides[x].select(*place, "i", "j", F.col("node").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in ("root", "size", "least", "most")])
    pairs = of("a").join(of("b"), [*place, "i", "j"]).where(
        "root_a <> root_b and size_a between least_b and most_b and size_b <= most_a and (size_a < size_b or size_a = size_b and a < b)"
    )
    return pairs.select("a", "b", "root_a", "root_b").distinct()


def near_duplicates(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words_each``-word shingles overlap by
    ``percent`` of their union or more, directly or through others.  A-Z are
    lower-cased and words end at ASCII white space.

    Returns one row per input row: doc_id, n_shingles, component_id (the
    smallest doc_id of the component) and kept (whether that is the row's own).
    Texts that are null, empty or blank are linked with nothing.  Rows of one
    doc_id are judged each by its own text.  A null id never names a component
    that has another.  An empty table gives an empty result.
    """
    docs = id_and_text(docs)
    fields = "n_shingles long, content binary, signature binary"
    described = staged(docs.mapInArrow(_describe(words_each), with_id(docs, fields)), "shingle-signatures")
    nodes = described.where("n_shingles > 0").groupBy("content").agg(F.min("doc_id").alias("first_id"), F.first("signature").alias("signature"), F.first("n_shingles").alias("size"))
    nodes = staged(nodes.withColumn("node", F.monotonically_increasing_id()), "shingle-nodes", described.count())
    pairs = staged(candidates(nodes, percent / 100), "near-candidates")
    n_pairs = pairs.count()

    def sets_of(some: DataFrame, most: int) -> DataFrame:
        wanted = nodes.join(some.select("node").distinct(), "node").select("node", "content", "first_id")
        texts = docs.join(wanted.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
        # a text may have no id at all
        texts = texts.unionByName(docs.where(F.col("doc_id").isNull())).select("text")
        found = texts.mapInArrow(_sets(words_each), "content binary, shingles binary").dropDuplicates(["content"])
        return staged(found.join(wanted, "content").select("node", "shingles"), "shingle-sets", most, SETS_A_FILE)

    sets = sets_of(pairs.select(F.explode(F.array("a", "b")).alias("node")), 2 * n_pairs)

    def confirmed(some: DataFrame, sets: DataFrame, most: int) -> DataFrame:
        of = lambda side: sets.select(F.col("node").alias(side), F.col("shingles").alias(f"of_{side}"))
        links = some.select("a", "b").join(of("a"), "a").join(of("b"), "b").mapInArrow(_linked(percent), "a long, b long")
        return staged(links, "near-links", most, SETS_A_FILE)

    # one link down from each document, so these are trees
    best = confirmed(pairs.groupBy("b").agg(F.max_by("a", F.struct("likeness", "a")).alias("a")), sets, n_pairs)
    roots = tree_roots(best.select(F.col("b").alias("node"), F.col("a").alias("root")))
    for side in ("a", "b"):
        of = roots.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}"))
        pairs = pairs.join(of, side, "left").withColumn(f"root_{side}", F.coalesce(f"root_{side}", side))
    pairs = staged(pairs.where("root_a <> root_b"), "near-candidates", n_pairs)
    links = confirmed(pairs, sets, n_pairs).join(pairs, ["a", "b"]).select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
    joined = connected_components(links).select(F.col("node").alias("tree"), F.col("root").alias("low"))
    trees = nodes.select("content", "node", "first_id").join(roots, "node", "left").withColumn("tree", F.coalesce("root", "node"))

    members = trees.drop("root").join(joined, "tree", "left").withColumn("root", F.coalesce("low", "tree")).drop("tree", "low")
    members = staged(members, "near-members")
    left = staged(crowded(members.select("node", "root").join(nodes, "node")), "crowded-regions")
    n_left = left.count()
    if n_left:
        sets = sets_of(left, n_left)
        rare = staged(rare_shingles(sets.join(left, "node"), percent), "rare-shingles")
        met = staged(meetings(rare), "near-candidates")
        open_pairs = staged(likely(met, nodes, percent / 100), "near-candidates")
        links = confirmed(open_pairs, sets, open_pairs.count()).join(met, ["a", "b"])
        joined = connected_components(links.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
        joined = joined.select(F.col("node").alias("root"), F.col("root").alias("low"))
        members = members.join(joined, "root", "left").withColumn("root", F.coalesce("low", "root"))
    smallest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = members.join(smallest, "root").select("content", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        described.join(named, "content", "left")
        .withColumn("component_id", component)
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicates(table(spark, folder, "documents"), words_each=2)
