"""Quality classifier by positive-unlabelled learning.

Trusted good documents are positives; everything else is unlabelled web text,
a mixture of good and bad.  With the share of good documents (the class prior
``p``) known, the risk of a classifier on the mixture follows without a single
negative example: ``p * E_pos[loss(+)] + E_unl[loss(-)] - p * E_pos[loss(-)]``.
The last two terms stand for the negatives' risk, which cannot be below zero;
where a step would push it there, the step is undone instead (the
non-negative estimator), so the model doesn't overfit the positives.

A text is described by how often its character classes follow each other,
which needs no vocabulary and works for any language, and by a few measures
of its words and lines.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricescope.llm.tokens import in_slices

# Documents (at most, on average) that the model is fitted on.
SAMPLE_ROWS = 20_000
STEPS = 400

# Character classes: a-z, A-Z, 0-9, blanks, line ends, other control and
# non-ASCII bytes, and every ASCII punctuation mark on its own.
_CLASSES = np.full(256, 5, np.int64)
_CLASSES[97:123], _CLASSES[65:91], _CLASSES[48:58] = 0, 1, 2
_CLASSES[[9, 32]], _CLASSES[[10, 11, 12, 13]] = 3, 4
_MARKS = [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]
_CLASSES[_MARKS] = np.arange(6, 6 + len(_MARKS))
N_CLASSES = 6 + len(_MARKS)
N_FEATURES = N_CLASSES ** 2 + 5


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``N_FEATURES`` numbers per text; null counts as empty."""
    rows = []
    for text in texts.to_pylist():
        data = (text or "").encode()
        kinds = _CLASSES[np.frombuffer(b"\n" + data + b"\n", np.uint8)]
        pairs = np.bincount(kinds[:-1] * N_CLASSES + kinds[1:], minlength=N_CLASSES ** 2)
        words, lines = data.split(), data.split(b"\n")
        rows.append(np.concatenate([np.sqrt(pairs / (len(data) + 1)), [
            np.log1p(len(words)), len(data) / (len(words) + 1) / 10,
            len(set(words)) / (len(words) + 1), len(set(lines)) / len(lines),
            np.sqrt(sum(map(eq, words, words[1:])) / (len(words) + 1))]]))
    return np.array(rows, np.float32).reshape(len(rows), N_FEATURES)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is good."""
        return _sigmoid(text_features(texts) @ self.weights + self.bias)


def fit_non_negative(features: np.ndarray, positive: np.ndarray, prior: float,
                     steps: int = STEPS, rate: float = 0.05, decay: float = 1e-3) -> QualityModel:
    """Linear model with logistic loss that minimises the non-negative risk.

    ``features`` are those of the unlabelled rows and are standardised in place;
    ``positive`` marks the trusted ones among them.
    """
    mean = features.mean(axis=0)
    features -= mean
    spread = np.sqrt(np.einsum("ij,ij->j", features, features) / len(features)) + np.float32(1e-3)
    features /= spread
    of_all = np.float32(1 / len(features))
    of_positive = (positive * (prior / positive.sum())).astype(np.float32)
    w, bias = np.zeros(features.shape[1] + 1, np.float32), features.shape[1]
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        margin = features @ w[:bias] + w[bias]
        good, loss = _sigmoid(margin), np.logaddexp(0, margin)
        # Derivatives of the risk by each row's margin.
        slope = good * (of_all - of_positive)
        slope = -slope if loss @ (of_all - of_positive) < 0 else slope + (good - 1) * of_positive
        gradient = np.append(slope @ features + decay * w[:bias], slope.sum())
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2
        w -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    weights = w[:bias] / spread
    return QualityModel(weights, float(w[bias] - mean @ weights))


def held_out(doc_id: str) -> Column:
    """Whether labels of this document must not be learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def train_quality_model(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id",
                        text: str = "text", sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on documents outside the held-out part.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good).  A random sample of
    about ``sample_rows`` documents is the unlabelled text; those of them
    marked good are the positives.  The class prior is the share of good ones
    among all labels outside the held-out part.  Without positives every
    score is 0.5.
    """
    known = (labels.where(~held_out("doc_id") & F.col("quality").isNotNull())
             .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    share = min(1.0, sample_rows / max(1, docs.count()))
    # The id's hash picks the sample, so reruns fit the same model.
    picked = F.xxhash64(F.lit(1), F.col(doc_id)) / F.lit(2.0 ** 64) + 0.5 < F.lit(share)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in in_slices(batch.column(1)):
                rows = [x.tobytes() for x in text_features(texts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(rows)], ["doc_id", "features"])

    id_type = docs.schema[doc_id].dataType.simpleString()
    sample = (docs.where(picked & ~held_out(doc_id)).select(F.col(doc_id).alias("doc_id"), text)
              .mapInArrow(describe, f"doc_id {id_type}, features binary")
              .join(known, "doc_id", "left").select("doc_id", "features", "quality")
              .toArrow())  # bounded by ``sample_rows``
    order = pc.sort_indices(sample.column("doc_id"))
    good = pc.equal(sample.column("quality"), 1).fill_null(False).take(order).to_numpy()
    if not good.any():
        return QualityModel(np.zeros(N_FEATURES, np.float32), 0.0)
    prior = known.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    features = np.empty((len(order), N_FEATURES), np.float32)
    for row, at in zip(features, order.to_pylist()):
        row[:] = np.frombuffer(sample.column("features")[at].as_buffer(), np.float32)
    del sample
    return fit_non_negative(features, good, prior)


def quality_score(model: QualityModel) -> Callable[[Column | str], Column]:
    """Column function: the model's score of a text column."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(model.scores(part) for _, part in in_slices(texts))]))

    return score


def classify_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score``, ``predicted``.

    ``score`` is between 0 and 1, higher for better texts; ``predicted`` is 1
    from 0.5 on.  Null texts score like empty ones.  Only the text counts.
    """
    model = train_quality_model(docs, labels, doc_id, text)
    scored = docs.select(F.col(doc_id).alias("doc_id"),
                         F.coalesce(held_out(doc_id), F.lit(False)).alias("held_out"),
                         quality_score(model)(F.col(text)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
