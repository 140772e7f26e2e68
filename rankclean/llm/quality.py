"""Document quality by supervised subword embeddings.

Every word, every pair of neighbouring words and every run of three or four
characters inside a word is hashed to a learned vector. A document is the mean of its
vectors, and a softmax layer on top tells good from poor. Training runs on a
bounded sample of labelled documents, by stochastic gradient descent in numpy.
As the layers are linear up to the softmax, a trained model is one number for
each hash bucket, small enough to go to every task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankclean.llm.text_hashing import BLANK, code_points, mix, word_codes

BUCKETS = 1 << 17
DIMENSIONS = 8
CHARACTER_RUNS = (3, 4)
#: Labelled documents to learn from, about so many, drawn by a hash of their id.
TRAINING_DOCUMENTS = 6000
EPOCHS = 4
LEARNING_RATE = 8.0
#: Scores from here on count as good.
GOOD = 0.7
_SAME_WORD = np.uint64(0x5851F42D4C957F2D)
_NEXT_WORD = np.uint64(0x2545F4914F6CDD1D)


def text_features(text: str | None) -> np.ndarray:
    """The hash buckets of a text's words, word pairs and character runs, and one that every text has.

    A word followed by itself falls into a bucket of its own, whatever the
    word, so that repetition shows for words never met in training.
    """
    points = code_points(text or "")
    words = word_codes(points)
    pairs = np.where(words[1:] == words[:-1], _SAME_WORD, mix(words[:-1] * _NEXT_WORD + words[1:]))
    parts = [np.full(1, _NEXT_WORD), words, pairs]
    blank = points == BLANK
    blanks = np.concatenate([[0], np.cumsum(blank)])
    wide = points.astype(np.uint64)
    for size in CHARACTER_RUNS:
        runs = len(points) - size + 1
        if runs < 1:
            continue
        codes = wide[:runs]
        for k in range(1, size):
            codes = codes * _NEXT_WORD + wide[k:k + runs]
        # A run may begin or end with the blank around a word, but holds none inside.
        inside = blanks[size - 1:size - 1 + runs] == blanks[1:1 + runs]
        parts.append(mix(codes[inside] + np.uint64(size)))
    return (np.concatenate(parts) & np.uint64(BUCKETS - 1)).astype(np.int32)


@dataclass
class QualityModel:
    """Log-odds for good that each bucket adds, on average over a text's features, and a constant."""

    weights: np.ndarray
    constant: float

    def score(self, text: str | None) -> float:
        odds = self.constant + float(self.weights[text_features(text)].mean(dtype=float))
        return float(1 / (1 + np.exp(-np.clip(odds, -500, 500))))


def train(texts: list[str | None], labels: np.ndarray, epochs: int = EPOCHS, seed: int = 0) -> QualityModel:
    """Learn the vectors and the softmax layer from texts labelled 1 (good) or 0.

    Without texts of both kinds there is nothing to tell apart: all scores are then the share of good ones.
    """
    rng = np.random.default_rng(seed)
    good = (np.sum(labels) + 0.5) / (len(labels) + 1)
    if len(set(np.asarray(labels).tolist())) < 2:
        return QualityModel(np.zeros(BUCKETS, np.float32), float(np.log(good / (1 - good))))
    vectors = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.log(np.array([1 - good, good], np.float32))
    for step in range(epochs * len(texts)):
        if step % len(texts) == 0:
            order = rng.permutation(len(texts))
        k = order[step % len(texts)]
        rate = LEARNING_RATE * (1 - step / (epochs * len(texts)))
        buckets, counts = np.unique(text_features(texts[k]), return_counts=True)
        share = (counts / counts.sum()).astype(np.float32)
        mean = share @ vectors[buckets]
        odds = mean @ layer + bias
        chance = np.exp(odds - odds.max())
        error = chance / chance.sum() - np.eye(2, dtype=np.float32)[int(labels[k])]
        vectors[buckets] -= rate * share[:, None] * (layer @ error)
        layer -= 0.1 * rate * np.outer(mean, error)
        bias -= 0.01 * rate * error
    return QualityModel(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def train_on_labels(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Learn from the documents that ``labels`` (doc_id, quality) marks; about ``rows`` of them are drawn."""
    marked = labels.where("quality in (0, 1)").select("doc_id", "quality")
    share = min(1.0, rows / max(1, marked.count()))
    drawn = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = docs.select("doc_id", "text").join(drawn, "doc_id").toPandas().sort_values("doc_id", kind="stable")
    return train(sample["text"].tolist(), sample["quality"].to_numpy(int))


def quality_score(model: QualityModel, text: str = "text") -> Column:
    """Column: the chance from 0 to 1 that the document in column ``text`` is good; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score, na_action=None).astype(float)

    return score(text)
