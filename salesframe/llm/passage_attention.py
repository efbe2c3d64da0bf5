"""Quality classification by attention-based multiple-instance learning.

Labels are given for documents, but what makes a document bad may be in one
part of it.  So each document is a bag of passages.  Every passage is encoded,
a gated attention learned from the document labels weighs the passages, and the
weighted mean of their representations gives the document's score.

A passage enters as the frequencies of neighbouring character classes (letters
in lower and upper case, digits, blanks, each punctuation mark, and so on) and
the shares of words that repeat one of the words just before them, so the score
depends on how a text is written and not on its language or topic.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.llm.byte_words import RangeHasher, text_bytes, words
from salesframe.llm.common import id_and_text, slices, table, with_id

PASSAGE_BYTES = 1024
#: Most labelled documents that the model is fitted on, with all their passages.
TRAINING_DOCUMENTS = 3000
KEEP_SCORE = 0.7
HELD_OUT = (4, 2)

_OWN_CLASS = " \n\t!\"#$%&'()*+,-./:;<=>?@[]_{|}~"


def _classes() -> np.ndarray:
    """Class of each UTF-8 byte: letters, digits, beyond ASCII, and each mark."""
    found = np.zeros(256, np.int64)
    for byte in range(256):
        c = chr(byte)
        if byte >= 0x80 or c.islower():
            found[byte] = 1
        elif c.isupper():
            found[byte] = 2
        elif c.isdigit():
            found[byte] = 3
        elif c in _OWN_CLASS:
            found[byte] = 4 + _OWN_CLASS.index(c)
    return found


_CLASS = _classes()
_N = int(_CLASS.max()) + 1
_PAIRS = _N * _N
#: How many words back a repeated word is looked for.
_BACK = 3
FEATURES = _PAIRS + _BACK


def passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the number of passages of each text."""
    data, offsets = text_bytes(column)
    sizes = np.diff(offsets)
    each = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    first = np.cumsum(each) - each
    pair = _CLASS[data]
    pair[1:] += pair[:-1] * _N
    pair[offsets[:-1][sizes > 0]] %= _N
    passage = np.repeat(first, sizes) + (np.arange(len(data)) - np.repeat(offsets[:-1], sizes)) // PASSAGE_BYTES
    total = int(each.sum())
    counts = np.bincount(passage * _PAIRS + pair, minlength=total * _PAIRS).reshape(total, _PAIRS)
    found = np.zeros((total, FEATURES), np.float32)
    found[:, :_PAIRS] = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))
    starts, ends, _ = words(data, offsets)
    if len(starts):
        word, of = RangeHasher(data, fold_case=True)(starts, ends), passage[starts]
        n = np.maximum(np.bincount(of, minlength=total), 1)
        for back in range(1, min(_BACK, len(word) - 1) + 1):
            same = (word[back:] == word[:-back]) & (of[back:] == of[:-back])
            found[:, _PAIRS + back - 1] = np.bincount(of[back:], same, total) / n
    return found, each


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Encoder, gated attention and output weights."""

    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, features: int = FEATURES, width: int = 16, seed: int = 3) -> AttentionModel:
        draw = np.random.default_rng(seed)
        shapes = {"encode": (features, width), "encode_bias": (width,), "view": (width, width), "gate": (width, width), "attend": (width,), "out": (width,), "out_bias": (1,)}
        return cls({k: (draw.normal(0, (2 / sum(s)) ** 0.5, s) if len(s) > 1 or k in ("attend", "out") else np.zeros(s)).astype(np.float32) for k, s in shapes.items()})

    def _forward(self, x: np.ndarray, each: np.ndarray) -> dict[str, np.ndarray]:
        w, starts = self.weights, np.cumsum(each) - each
        coded = np.tanh(x @ w["encode"] + w["encode_bias"])
        view, gate = np.tanh(coded @ w["view"]), _sigmoid(coded @ w["gate"])
        raw = (view * gate) @ w["attend"]
        weight = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), each))
        weight /= np.repeat(np.add.reduceat(weight, starts), each)
        bag = np.add.reduceat(weight[:, None] * coded, starts)
        return {"coded": coded, "view": view, "gate": gate, "weight": weight, "bag": bag, "score": _sigmoid(bag @ w["out"] + w["out_bias"])}

    def score(self, x: np.ndarray, each: np.ndarray) -> np.ndarray:
        return self._forward(x, each)["score"] if len(each) else np.zeros(0)

    def gradient(self, x: np.ndarray, each: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss."""
        w, f, starts = self.weights, self._forward(x, each), np.cumsum(each) - each
        error = (f["score"] - labels) / len(labels)
        on_bag = np.repeat(error[:, None] * w["out"], each, axis=0)
        pull = (on_bag * f["coded"]).sum(1)
        on_raw = f["weight"] * (pull - np.repeat(np.add.reduceat(f["weight"] * pull, starts), each))
        on_view = on_raw[:, None] * w["attend"] * f["gate"] * (1 - f["view"] ** 2)
        on_gate = on_raw[:, None] * w["attend"] * f["view"] * f["gate"] * (1 - f["gate"])
        on_coded = f["weight"][:, None] * on_bag + on_view @ w["view"].T + on_gate @ w["gate"].T
        on_code = on_coded * (1 - f["coded"] ** 2)
        return {
            "encode": x.T @ on_code, "encode_bias": on_code.sum(0), "view": f["coded"].T @ on_view, "gate": f["coded"].T @ on_gate,
            "attend": (f["view"] * f["gate"]).T @ on_raw, "out": f["bag"].T @ error, "out_bias": error.sum(keepdims=True),
        }


def fit(bags: list[np.ndarray], labels: np.ndarray, epochs: int = 12, batch: int = 32, rate: float = 0.01, decay: float = 1e-4) -> AttentionModel:
    """Fit by Adam on small batches, in a fixed order of chance."""
    model, draw = AttentionModel.new(bags[0].shape[1]), np.random.default_rng(5)
    first = {k: np.zeros_like(v) for k, v in model.weights.items()}
    second, step = {k: np.zeros_like(v) for k, v in model.weights.items()}, 0
    for epoch in range(epochs):
        order = draw.permutation(len(bags))
        for at in range(0, len(order), batch):
            chosen, step = order[at : at + batch], step + 1
            each = np.array([len(bags[i]) for i in chosen])
            found = model.gradient(np.concatenate([bags[i] for i in chosen]).astype(np.float32), each, labels[chosen])
            speed = rate * (1 - epoch / epochs)
            for k, g in found.items():
                g = g + decay * model.weights[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                model.weights[k] = (
                    model.weights[k] - speed * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)
                ).astype(np.float32)
    return model


def _training_bags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        x, each = passages(batch.column("text"))
        bags = [bag.astype(np.float16).tobytes() for bag in np.split(x, np.cumsum(each)[:-1])]
        yield pa.record_batch([batch.column("label"), pa.array(bags, pa.binary())], ["label", "bag"])


def held_out(doc_id) -> F.Column:
    """Whether a document's label is kept back from training."""
    parts, part = HELD_OUT
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality") -> AttentionModel | None:
    """Fit on at most TRAINING_DOCUMENTS labelled documents that are not held
    out, chosen by a hash of their id.  None without such documents."""
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.select("doc_id", F.col(label).cast("float").alias("label")).dropDuplicates(["doc_id"])
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    # never more than TRAINING_DOCUMENTS small rows
    bags = id_and_text(docs).join(F.broadcast(known), "doc_id").select("label", "text")
    found = bags.mapInArrow(_training_bags, "label float, bag binary").limit(TRAINING_DOCUMENTS).collect()
    if not found:
        return None
    # the order of arrival must not change the model
    found.sort(key=lambda r: (r["label"], bytes(r["bag"])))
    x = [np.frombuffer(r["bag"], np.float16).reshape(-1, FEATURES) for r in found]
    return fit(x, np.array([r["label"] for r in found], np.float32))


def _scores(model: AttentionModel | None):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20):
            if model is None:
                score = np.ones(batch.num_rows)
            else:
                score = model.score(*passages(batch.column("text")))
            yield pa.record_batch([batch.column("doc_id"), pa.array(score.astype(np.float64))], ["doc_id", "score"])

    return run


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text: doc_id, held_out, score (0 to 1, higher is
    better) and predicted (1 from KEEP_SCORE on).

    A null text is scored as an empty one; repeated rows and null ids pass
    through; without usable labels nothing is known against a document and it
    scores 1; an empty table gives an empty result.
    """
    model, docs = train(docs, labels), id_and_text(docs)
    scored = docs.mapInArrow(_scores(model), with_id(docs, "score double"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame, keep: float = KEEP_SCORE) -> DataFrame:
    """The rows of ``docs`` that score ``keep`` or more, with all their columns."""
    model = train(docs, labels)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20):
            texts = pc.fill_null(batch.column("text"), "")
            yield batch if model is None else batch.filter(pa.array(model.score(*passages(texts)) >= keep))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    return quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))
