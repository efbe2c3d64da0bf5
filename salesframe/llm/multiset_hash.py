"""Document fingerprints by a homomorphic multiset hash.

Every paragraph is hashed to a wide vector, and a document's fingerprint is the
sum of its paragraphs' vectors modulo powers of two.  The order of paragraphs
does not matter, and a fingerprint is kept up to date by adding or subtracting
the vector of a paragraph.  The first EXACT lanes are uniform hashes of whole
paragraphs: they agree only for the same paragraphs.  The other lanes are sums
of signs that the paragraph's word pairs draw, small for unrelated texts and
alike for similar ones, so two fingerprints also say how alike the texts are.

Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesframe.llm.common import id_and_text, table

EXACT, EXACT_BITS = 8, 32
LANES, LANE_BITS = 64, 16
#: Stretches of ids for each shuffle partition, so that partitions even out.
STRETCHES = 4


def _hex(value: Column, bits: int) -> Column:
    return F.lpad(F.lower(F.hex(value.bitwiseAND((1 << bits) - 1))), bits // 4, "0")


def _exact_lanes(paragraphs: Column) -> Column:
    """Sums of each paragraph's hashes modulo 2 ** EXACT_BITS, written in hex."""
    mask = (1 << EXACT_BITS) - 1
    lane = lambda i: F.aggregate(
        paragraphs, F.lit(0).cast("long"), lambda total, p: (total + F.xxhash64(F.lit(i), p["one"], p["two"]).bitwiseAND(mask)).bitwiseAND(mask)
    )
    return F.concat(*[_hex(lane(i), EXACT_BITS) for i in range(EXACT)])


def _changed(fingerprint: Column, paragraph: Column, sign: int) -> Column:
    one, two = F.xxhash64(paragraph), F.xxhash64(F.lit(1), paragraph)
    words = F.split(paragraph, " ")
    hashes = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda word, following: F.xxhash64(word, following))
    drawn = lambda i, h: F.when(h.bitwiseAND(LANES - 1) == i, F.when(h.bitwiseAND(LANES) > 0, 1).otherwise(-1)).otherwise(0).cast("long")
    changes = [F.xxhash64(F.lit(i), one, two).bitwiseAND((1 << EXACT_BITS) - 1) for i in range(EXACT)]
    lane = lambda i: F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: total + drawn(i, h))
    changes += [lane(i) for i in range(LANES)]
    lanes, at = [], 1
    for change, bits in zip(changes, [EXACT_BITS] * EXACT + [LANE_BITS] * LANES, strict=True):
        known = F.conv(F.substring(fingerprint, at, bits // 4), 16, 10).cast("long")
        lanes.append(_hex(known + change * sign, bits))
        at += bits // 4
    return F.concat(*lanes)


def with_paragraph(fingerprint: Column, paragraph: Column) -> Column:
    """The fingerprint after a paragraph was added to the document."""
    return _changed(fingerprint, paragraph, 1)


def without_paragraph(fingerprint: Column, paragraph: Column) -> Column:
    """The fingerprint after a paragraph was deleted from the document."""
    return _changed(fingerprint, paragraph, -1)


def _likeness(one: Column, two: Column) -> Column:
    """Cosine of two lists of signed lanes, 0 for opposed ones."""
    product = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: (x * y).cast("double")), F.lit(0.0), lambda t, x: t + x)
    size = F.sqrt(product(one, one) * product(two, two))
    return F.when(size > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), product(one, two) / size))).otherwise(0.0)


def _in_stretches(docs: DataFrame) -> DataFrame:
    """Deal the documents out by stretches of their id, and send the first
    document of each stretch to the one before as well, as a guest at its end.
    So each finds the document that follows it without an order over all."""
    parts = STRETCHES * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(parts)]
    found = docs.agg(F.percentile_approx("doc_id", shares, 20 * parts), F.min("doc_id")).first()
    bounds = sorted({*(found[0] or []), found[1]} - {None}) or [0]
    # two short searches instead of one over all bounds
    step = max(1, int(len(bounds) ** 0.5))
    groups = [bounds[i : i + step] for i in range(0, len(bounds), step)]
    lists = F.array(*[F.array(*map(F.lit, g)) for g in groups])
    heads = F.array(*[F.lit(g[0]) for g in groups])
    reached = lambda values: F.greatest(F.lit(1), F.size(F.filter(values, lambda b: b <= F.col("doc_id"))))
    dealt = docs.withColumn("group", reached(heads)).withColumn("within", reached(lists[F.col("group") - 1]))
    own = (F.col("group") - 1) * step + F.col("within") - 1
    first = F.coalesce(lists[F.col("group") - 1][F.col("within") - 1] == F.col("doc_id"), F.lit(False))
    before = (own + len(bounds) - 1) % len(bounds)
    places = F.when(first, F.array(F.struct(own.alias("stretch"), F.lit(False).alias("guest")), F.struct(before.alias("stretch"), F.lit(True).alias("guest"))))
    places = places.otherwise(F.array(F.struct(own.alias("stretch"), F.lit(False).alias("guest"))))
    return dealt.select("doc_id", "text", F.inline(places))


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text, and an edited text whose last quarter is
    replaced by the beginning of the next document.

    Returns one row per input row: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (likeness of the fingerprint to
    the edited text's and to the next document's, 1 if equal).  Documents follow
    each other by doc_id, a number, and the first follows the last; repeated ids
    follow each other; rows without an id come first.  A null text counts as
    empty.  An empty table gives an empty result.
    """
    order = Window.partitionBy("stretch").orderBy("guest", "doc_id", "text")
    texts = _in_stretches(id_and_text(docs)).select(
        "stretch", "guest", "doc_id", "text", F.row_number().over(order).alias("place"), F.coalesce(F.lead("text").over(order), F.lit("")).alias("next")
    )
    n, quarter = F.length("text"), F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - quarter), F.substring("next", F.lit(1), quarter))
    texts = texts.select("stretch", "guest", "doc_id", "place", "text", edited.alias("edited"))

    hashed = lambda name: F.transform(F.split(name, "\n"), lambda p: F.struct(F.xxhash64(p).alias("one"), F.xxhash64(F.lit(1), p).alias("two")))
    exact = texts.select(
        "stretch", "guest", "doc_id", "place", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        hashed("text").alias("of_text"), hashed("edited").alias("of_edited"),
    ).withColumn("of_text", _exact_lanes(F.col("of_text"))).withColumn("of_edited", _exact_lanes(F.col("of_edited")))

    # every pair of neighbouring words of a paragraph draws a lane and a sign
    both = F.array(F.struct(F.lit(1).alias("own"), F.col("text")), F.struct(F.lit(0).alias("own"), F.col("edited").alias("text")))
    paragraphs = texts.select("stretch", "place", F.inline(both)).select("stretch", "place", "own", F.explode(F.split("text", "\n")).alias("paragraph"))
    words = paragraphs.select("stretch", "place", "own", F.split("paragraph", " ").alias("word"))
    pairs = words.select("stretch", "place", "own", F.inline(F.arrays_zip("word", F.slice("word", 2, F.size("word")).alias("following"))))
    drawn = pairs.select("stretch", "place", "own", F.xxhash64("word", "following").alias("hash"))
    signed = lambda count: F.when(F.col("hash").bitwiseAND(LANES) > 0, count).otherwise(-count)
    lanes = drawn.groupBy("stretch", "place", F.col("hash").bitwiseAND(LANES - 1).alias("lane")).agg(
        F.sum(signed(F.col("own"))).alias("own"), F.sum(signed(1 - F.col("own"))).alias("edited")
    )
    of = lanes.groupBy("stretch", "place").agg(F.map_from_entries(F.collect_list(F.struct("lane", F.struct("own", "edited")))).alias("lanes"))
    every = F.array(*[F.lit(i).cast("long") for i in range(LANES)])
    listed = lambda name: F.transform(every, lambda i: F.coalesce(F.col("lanes")[i][name], F.lit(0).cast("long")))
    of = of.select("stretch", "place", listed("own").alias("own"), listed("edited").alias("edited"))

    joined = exact.join(of, ["stretch", "place"])
    following = Window.partitionBy("stretch").orderBy("place")
    joined = joined.select("*", F.lead("own").over(following).alias("after"), F.lead("of_text").over(following).alias("of_after")).where(~F.col("guest"))
    written = lambda start, values: F.concat(start, F.array_join(F.transform(values, lambda v: _hex(v, LANE_BITS)), ""))
    near = lambda start, values: F.when(F.col("of_text") == F.col(start), 1.0).otherwise(_likeness(F.col("own"), F.col(values)))
    return joined.select(
        "doc_id", "n_chars", "edited_sha256", written(F.col("of_text"), F.col("own")).alias("fingerprint"),
        written(F.col("of_edited"), F.col("edited")).alias("edited_fingerprint"), near("of_edited", "edited").alias("near_edited"), near("of_after", "after").alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    return fingerprints(table(spark, folder, "documents"))
