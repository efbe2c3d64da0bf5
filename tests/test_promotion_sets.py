"""Promotion sets of any size against all subsets."""

import random
from itertools import combinations

from salesframe.plans.promotion_sets import promotion_combinations_of


def test_sets_of_any_size(spark):
    draw = random.Random(6)
    rows = []
    for _ in range(400):
        names = [n for n in "abcdefg" if draw.random() < 0.6] + [f"x{draw.randrange(300)}"]
        draw.shuffle(names)
        rows.append((", ".join([*names, names[0], ""]), draw.choice(["Cancelled", "Shipped", None])))
    rows += [(None, "Shipped"), ("", "Shipped"), (" ,", "Cancelled")]
    want, promoted = {}, [({n.strip() for n in p.split(",")} - {""}, s) for p, s in rows if p and p.strip(" ,")]
    for size in range(2, 9):
        for names in combinations("abcdefg", size):
            own = [s for p, s in promoted if set(names) <= p]
            if len(own) * 100 >= 5 * len(promoted):
                want[",".join(names)] = (len(own), round(100 * own.count("Cancelled") / len(own), 9))
    got = promotion_combinations_of(spark.createDataFrame(rows, "promotion_ids string, status string"), min_pct=5)
    assert {r.promotions: (r.lines, round(r.cancelled_pct, 9)) for r in got.collect()} == want
    assert max(len(k) for k in want) > 7


def test_no_promotions(spark):
    assert promotion_combinations_of(spark.createDataFrame([(None, "Shipped")], "promotion_ids string, status string")).count() == 0
