"""Meeting by rare shingles: every pair that is similar enough, and few others.
All sets and texts are made up for these tests."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from salesframe.llm import lsh_forest


def met(spark, sets):
    rows = [(i, i, bytearray(np.array(sorted(s), np.int64).tobytes())) for i, s in enumerate(sets)]
    rare = lsh_forest.rare_shingles(spark.createDataFrame(rows, "node long, root long, shingles binary"), 80)
    return [(r["a"], r["b"]) for r in lsh_forest.meetings(rare).collect()]


@pytest.mark.parametrize("block", [4096, 3])
def test_all_similar_sets_meet(spark, monkeypatch, block):
    monkeypatch.setattr(lsh_forest, "BLOCK_SETS", block)
    draw = random.Random(7)
    sets = []
    for size in (1, 2, 4, 5, 9, 10, 11, 40, 200):
        common = set(draw.sample(range(1000), size))
        for _ in range(12):
            kept = set(draw.sample(sorted(common), size - draw.randrange(size // 5 + 1)))
            sets.append(kept | set(draw.sample(range(2000), draw.randrange(size // 6 + 1))))
    want = {(a, b) for a, b in combinations(range(len(sets)), 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    got = met(spark, sets)
    unordered = [tuple(sorted(pair)) for pair in got]
    assert len(want) > 100 and want <= set(unordered)
    assert len(unordered) == len(set(unordered))


def test_common_wording_alone_is_no_meeting(spark):
    texts = [f"sold and shipped by shop number{i}" for i in range(2000)]
    sets = lsh_forest.shingle_sets(pa.array(texts), 2)
    assert met(spark, [s.view(np.int64).tolist() for s in sets]) == []


def test_texts_from_one_template_stay_apart(spark):
    texts = [f"sold and shipped by shop number{i}" for i in range(3000)] + ["sold and shipped by shop number7 "]
    got = lsh_forest.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words_each=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: i for i in range(3000)} | {3000: 7}
