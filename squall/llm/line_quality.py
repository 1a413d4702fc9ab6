"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What speaks for either are features of the line and of its
neighbours, and the labels of adjacent lines depend on each other. A document's score is
the share of its length that lies in good lines, by the forward-backward marginals.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.llm.arrow import batch_of, text_blocks
from squall.llm.words import IN_WORD, hashed_words

SCORES = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

BYTES = np.arange(256)
UPPER = (BYTES >= 65) & (BYTES <= 90)
DIGIT = (BYTES >= 48) & (BYTES <= 57)
SPACE = BYTES <= 32
#: Signs other than those of ordinary prose.
SYMBOL = ~IN_WORD & ~SPACE & ~np.isin(BYTES, list(b".,;:'\"()-?"))
STOP = np.isin(BYTES, list(b".?!"))


class LineModel(NamedTuple):
    """Weights of the line features for the label good, and of label pairs of adjacent lines."""

    weights: np.ndarray
    transitions: np.ndarray


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, their lengths in bytes, and where each text's lines begin.

    An empty text is one empty line. Each line also has its neighbours' features, which
    are zero at the ends of a text.
    """
    lines = [t.split("\n") for t in texts]
    borders = np.cumsum([0] + [len(x) for x in lines])
    flat = [line for x in lines for line in x]
    encoded = [line.encode("utf-8", "replace") for line in flat]
    data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    lengths = np.array([len(e) for e in encoded])
    starts = np.cumsum(np.concatenate([[0], lengths[:-1] + 1]))

    def count(kind: np.ndarray) -> np.ndarray:
        return np.add.reduceat(kind[data], starts, dtype=np.int64)

    filled = np.maximum(lengths + 1 - count(SPACE), 1)
    words, first = hashed_words(flat)
    n_words = np.diff(first)
    own = np.repeat(np.arange(len(flat)), n_words)
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (own[1:] == own[:-1])
    order = np.lexsort((words, own))
    known = np.zeros(len(words), bool)
    known[1:] = (words[order][1:] == words[order][:-1]) & (own[order][1:] == own[order][:-1])
    per_word = np.maximum(n_words, 1)
    last = data[np.maximum(starts + lengths - 1, 0)]
    base = np.column_stack([
        count(SYMBOL) / filled, count(UPPER) / filled, count(DIGIT) / filled,
        np.bincount(own[again], minlength=len(flat)) / per_word, np.bincount(own[order][known], minlength=len(flat)) / per_word,
        np.log1p(n_words) / 5, filled / per_word / 20, (STOP[last] & (lengths > 0)).astype(float), (n_words == 0).astype(float),
    ])
    before, after = np.zeros_like(base), np.zeros_like(base)
    before[1:], after[:-1] = base[:-1], base[1:]
    before[borders[:-1]], after[borders[1:] - 1] = 0, 0
    return np.column_stack([np.ones(len(flat)), base, before, after]), lengths + 1, borders


def marginals(model: LineModel, features: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each line to be good, and the expected number of each pair of adjacent labels.

    All texts advance together, line by line; texts that have ended drop out.
    """
    good = 1 / (1 + np.exp(-np.clip(features @ model.weights, -30, 30)))
    emit = np.column_stack([1 - good, good])
    lengths = np.diff(borders)
    order = np.argsort(-lengths, kind="stable")
    starts, longest = borders[:-1][order], int(lengths.max(initial=0))
    active = np.searchsorted(-lengths[order], -np.arange(longest), side="left")
    step = np.exp(model.transitions)
    forward, backward = emit / emit.sum(1, keepdims=True), np.ones_like(emit)
    for t in range(1, longest):
        at = starts[:active[t]] + t
        now = (forward[at - 1] @ step) * emit[at]
        forward[at] = now / now.sum(1, keepdims=True)
    for t in range(longest - 1, 0, -1):
        at = starts[:active[t]] + t
        now = (backward[at] * emit[at]) @ step.T
        backward[at - 1] = now / now.sum(1, keepdims=True)
    both = forward * backward
    inner = np.setdiff1d(np.arange(len(emit)), borders[:-1])
    pairs = forward[inner - 1][:, :, None] * step * (emit[inner] * backward[inner])[:, None, :]
    pairs /= pairs.sum((1, 2), keepdims=True)
    return both[:, 1] / both.sum(1), pairs.sum(0)


def fit_line_model(texts: list[str], labels: list[int], rounds: int = 200, rate: float = 0.1, decay: float = 1e-3) -> LineModel:
    """Fit the field to texts whose lines all carry the text's label (1: good).

    Gradient steps on the likelihood, every text counted alike, with a quadratic penalty.
    """
    parts = [line_features(texts[i:i + 256]) for i in range(0, len(texts), 256)]
    features = np.concatenate([p[0] for p in parts])
    lengths = np.concatenate([np.diff(p[2]) for p in parts])
    borders = np.concatenate([[0], np.cumsum(lengths)])
    truth = np.repeat(np.asarray(labels, float), lengths)
    share = np.repeat(1 / lengths, lengths) / max(len(texts), 1)
    observed = np.zeros((2, 2))
    for label in (0, 1):
        observed[label, label] = (lengths[np.asarray(labels) == label] - 1).sum()
    model = LineModel(np.zeros(features.shape[1]), np.zeros((2, 2)))
    moments = [np.zeros(features.shape[1]), np.zeros((2, 2))], [np.zeros(features.shape[1]), np.zeros((2, 2))]
    for i in range(1, rounds + 1):
        good, pairs = marginals(model, features, borders)
        slopes = features.T @ ((truth - good) * share), (observed - pairs) / max(len(truth), 1)
        moved = []
        for k, (value, slope) in enumerate(zip(model, slopes, strict=True)):
            slope = slope - decay * value
            moments[0][k] = 0.9 * moments[0][k] + 0.1 * slope
            moments[1][k] = 0.99 * moments[1][k] + 0.01 * slope**2
            moved.append(value + rate * (moments[0][k] / (1 - 0.9**i)) / (np.sqrt(moments[1][k] / (1 - 0.99**i)) + 1e-8))
        model = LineModel(*moved)
    return model


def text_scores(model: LineModel, texts: list[str]) -> np.ndarray:
    """Share of each text's length in good lines, between 0 and 1."""
    features, lengths, borders = line_features(texts)
    good, _ = marginals(model, features, borders)
    return np.clip(np.add.reduceat(good * lengths, borders[:-1]) / np.add.reduceat(lengths, borders[:-1]), 0, 1)


def learn_quality(docs: DataFrame, labels: DataFrame, sample_size: int = 4000) -> LineModel:
    """Fit on at most ``sample_size`` documents that have a label.

    ``docs (doc_id, text)`` and ``labels (doc_id, quality)`` meet on ``doc_id``. The
    sample is the same in every run: labels in order of a hash of their id. Without any
    label every line is as likely good as bad.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("label")).where("doc_id IS NOT NULL AND label IN (0, 1)")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_size)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text or "", r.label))
    return fit_line_model([r.text or "" for r in rows] or [""], [r.label for r in rows] or [0], rounds=200 if rows else 0)


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id, score`` of every document of ``docs (doc_id, text)``, 1 for good throughout.

    A null text is an empty one, which is scored as one empty line. Null and repeated
    ids are kept.
    """
    def score(batches):
        for rows, texts in text_blocks(batches):
            yield batch_of(SCORES, rows.column(0), text_scores(model, texts))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def keep_good(docs: DataFrame, model: LineModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose column ``text`` scores at least ``least``, with all columns."""
    place = docs.columns.index("text")

    def keep(batches):
        for rows, texts in text_blocks(batches, place):
            yield rows.filter(pa.array(text_scores(model, texts) >= least))

    return docs.mapInArrow(keep, docs.schema)
