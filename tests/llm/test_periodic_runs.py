"""Runs of repeating words against a search that tries every period."""

import random

import numpy as np
from pyspark.sql import functions as F

from salesframe.llm import periodic_runs


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i < len(words) - period and words[i] == words[i + period]
            if same and start is None:
                start = i
            if not same and start is not None:
                length = i - start + period
                if length >= max(24, 3 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((s, n, p) for (s, n), p in found.items())


def made_up():
    draw = random.Random(5)
    texts = []
    for size in (0, 1, 23, 24, 60, 200, 700):
        for letters in (2, 3, 50):
            texts.append([f"w{draw.randrange(letters)}" for _ in range(size)])
    for period in [*range(1, 40), 57, 64, 100, 171]:
        loop = [f"w{draw.randrange(max(2, period))}" for _ in range(period)]
        length = draw.choice([3 * period, 3 * period - 1, 4 * period + 1, 7 * period])
        loop = (loop * 7)[:length]
        before, after = ([f"x{draw.randrange(9)}" for _ in range(draw.randrange(30))] for _ in range(2))
        texts.append(before + loop + after + loop[:period] * draw.randrange(5))
    word = ["a"]
    for _ in range(10):
        # Fibonacci words are full of runs within runs
        word = [x for c in word for x in (("a", "b") if c == "a" else ("a",))]
    return [*texts, word * 4]


def test_runs_match_all_periods(spark):
    texts = made_up()
    rows = [(i, draw_blank(i).join(t), "clash") for i, t in enumerate(texts)] + [(0, None, "x"), (None, "a " * 30, "x"), (None, "a " * 30, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    got = periodic_runs.with_strongest_run(periodic_runs.periodic_runs(docs)).collect()
    assert len(got) == len(rows)
    for r in got:
        words = texts[r.doc_id] if r.doc_id and r.n_words else ["a"] * r.n_words
        want = plain_runs(words)
        assert [tuple(x) for x in r.runs] == want
        dropped = {i for s, n, p in want for i in range(s + p, s + n)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        best = max(want, key=lambda x: (x[1] / x[2], -x[0], -x[2]), default=None)
        assert r.strongest == best


def draw_blank(i):
    return (" ", "\n\t", " \v ")[i % 3]


def test_texts_do_not_meet():
    texts = [t for t in made_up() if t]
    numbers = {w: i for i, w in enumerate({w for t in texts for w in t})}
    flat = np.array([numbers[w] for t in texts for w in t])
    sizes = np.array([len(t) for t in texts])
    together = periodic_runs.runs_of(flat, sizes).tolist()
    alone, first = [], 0
    for t in texts:
        own = periodic_runs.runs_of(np.array([numbers[w] for w in t]), np.array([len(t)]))
        alone += [[s + first, n, p] for s, n, p in own.tolist()]
        first += len(t)
    assert together == alone


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs.periodic_runs(docs).select(F.size("runs")).count() == 0
