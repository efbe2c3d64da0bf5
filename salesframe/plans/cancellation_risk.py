"""How likely a new order line is to be cancelled, learned from past lines.

A logistic regression on what is known when the order is placed.  Lines that
look alike are counted before the fit, so its passes read one row per kind of
line, however many lines there are.  Hashed features need no dictionary and
accept values that the past never had.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.functions.clean import norm_size, parse_mdy, promo_count
from salesframe.sources.tables import order_lines

CUTOFF = "2026-01-01"
FEATURES = ["promoted", "promotions", "fulfilment", "service_level", "category", "size", "b2b"]
#: Promotion counts from here on are one kind.
MANY_PROMOTIONS = 10


def _dated_lines(lines: DataFrame) -> DataFrame:
    """Each line once, with its day, features and outcome; lines without a real day go."""
    known = F.struct(
        parse_mdy(F.col("order_date")).alias("day"),
        F.col("promotion_ids").isNotNull().cast("string").alias("promoted"),
        F.least(promo_count(F.col("promotion_ids")), F.lit(MANY_PROMOTIONS)).cast("string").alias("promotions"),
        F.lower("fulfilment").alias("fulfilment"),
        F.lower("ship_service_level").alias("service_level"),
        F.col("category"),
        norm_size(F.col("size")).alias("size"),
        F.col("b2b").cast("string").alias("b2b"),
        # last, so that the outcome never decides which copy's features count
        F.coalesce(F.col("status") == "Cancelled", F.lit(False)).alias("cancelled"),
    )
    once = lines.groupBy(F.col("line_index").cast("bigint").alias("line_index")).agg(F.min(known).alias("line"))
    return once.select("line_index", "line.*").where(F.col("day").isNotNull())


def cancellation_risk_of(lines: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Lines dated on or after ``cutoff`` with their probability of cancellation,
    learned from the lines before it.

    One line of each outcome, without features, is added to the past.  It keeps
    every probability between 0 and 1, also where the past is empty or one-sided."""
    dated = _dated_lines(lines)
    past = dated.where(F.col("day") < F.lit(cutoff).cast("date"))
    kinds = past.groupBy(*FEATURES, "cancelled").agg(F.count(F.lit(1)).cast("double").alias("lines"))
    unknown = [F.lit(None).cast("string").alias(c) for c in FEATURES]
    added = lines.sparkSession.range(2).select(*unknown, (F.col("id") == 1).alias("cancelled"), F.lit(1.0).alias("lines"))
    hasher = FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=1 << 12)
    kinds = hasher.transform(kinds.unionByName(added)).withColumn("label", F.col("cancelled").cast("double"))
    model = LogisticRegression(weightCol="lines", regParam=1e-4, maxIter=50).fit(kinds)
    new = hasher.transform(dated.where(F.col("day") >= F.lit(cutoff).cast("date")))
    risk = vector_to_array(F.col("probability"))[1].alias("risk")
    return model.transform(new).select("line_index", "cancelled", risk)


def cancellation_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of cancellation for every order line from the cutoff on."""
    return cancellation_risk_of(order_lines(spark, base_dir))
