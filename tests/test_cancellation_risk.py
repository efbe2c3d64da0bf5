"""The cancellation model against the share of lines alike, and on odd input.
Small tables of lines are made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesframe.plans.cancellation_risk import CUTOFF, cancellation_risk_of
from salesframe.functions.clean import parse_mdy
from salesframe.sources.tables import order_lines


def _log_loss(cancelled, risk):
    return -np.mean(np.where(cancelled, np.log(risk), np.log1p(-risk)))


def test_risk_is_as_good_as_the_share_by_promotion(spark, sf_mid):
    lines = order_lines(spark, sf_mid)
    got = cancellation_risk_of(lines).toPandas().set_index("line_index")
    plain = lines.dropDuplicates(["line_index"]).select(
        "line_index", parse_mdy(F.col("order_date")).alias("day"), F.col("promotion_ids").isNull().alias("bare"),
        F.coalesce(F.col("status") == "Cancelled", F.lit(False)).alias("cancelled"),
    ).where("day is not null").toPandas()
    new = plain["day"].astype(str) >= CUTOFF
    share = plain[~new].groupby("bare")["cancelled"].mean()
    new = plain[new].set_index("line_index")
    assert set(got.index) == set(new.index) and got.index.is_unique
    assert got["risk"].between(0, 1, inclusive="neither").all()
    got = got.loc[new.index]
    assert (got["cancelled"] == new["cancelled"]).all()
    assert _log_loss(got["cancelled"], got["risk"]) <= 1.02 * _log_loss(new["cancelled"], new["bare"].map(share))


def test_outcomes_of_scored_lines_change_no_risk(spark, odd_dir):
    lines = order_lines(spark, odd_dir)
    late = F.coalesce(parse_mdy(F.col("order_date")) >= F.lit(CUTOFF).cast("date"), F.lit(False))
    other = lines.withColumn("status", F.when(late, "Cancelled").otherwise(F.col("status"))).withColumn("qty", F.lit(7))
    first, second = ({r.line_index: r.risk for r in cancellation_risk_of(x).collect()} for x in (lines, other))
    assert first == pytest.approx(second, abs=1e-9)


@pytest.mark.parametrize("past", [[], [(1, "12-01-25", "Cancelled")]])
def test_an_empty_or_one_sided_past_gives_probabilities(spark, sf_mid, past):
    like = order_lines(spark, sf_mid).limit(0)
    rows = spark.createDataFrame([*past, (2, "01-05-26", None), (3, "no day", "Shipped")],
                                 "line_index bigint, order_date string, status string")
    got = cancellation_risk_of(like.unionByName(rows, allowMissingColumns=True)).collect()
    assert [(r.line_index, r.cancelled) for r in got] == [(2, False)] and 0 < got[0].risk < 1
