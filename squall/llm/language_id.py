"""Language of a text: the nearest of several centroids per language.

A text is a vector of its letter n-grams, weighted by TF-IDF and normalised. Each
language has a few centroids found by clustering, so that it may hold different kinds of
text. The nearest centroid by cosine names the language; a text that lies further from
it than nearly all training texts did is marked as rejected.
"""

from __future__ import annotations

import functools
import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.llm.arrow import batch_of, text_blocks

UNDETERMINED = "und"
DIMENSIONS = 1 << 13
LONGEST_GRAM = 3
PREDICTIONS = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])


class LanguageModel(NamedTuple):
    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    #: Language of each centroid, and the least cosine that is not rejected there.
    owner: np.ndarray
    reach: np.ndarray


@functools.cache
def is_letter() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(sys.maxunicode + 1)])


def gram_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of hashed n-grams of 1 to 3 letters per text, and whether the text has a letter.

    Runs of other characters count as one space; grams reach across at most one.
    """
    counts, letters = np.zeros((len(texts), DIMENSIONS), np.float32), np.zeros(len(texts), bool)
    for i, text in enumerate(texts):
        codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
        letter = is_letter()[codes]
        letters[i] = letter.any()
        codes = np.where(letter, codes, 32)
        codes = codes[letter | np.concatenate([[True], letter[:-1]])] if len(codes) else codes
        gram = np.zeros(len(codes), np.uint32)
        for n in range(min(LONGEST_GRAM, len(codes))):
            gram = (gram[:len(codes) - n] * np.uint32(0x01000193)) ^ codes[n:]
            place = ((gram + np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - DIMENSIONS.bit_length() + 1)
            counts[i] += np.bincount(place, minlength=DIMENSIONS)
    return counts, letters


def unit_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """Unit centroids by k-means on cosine, started from mutually distant vectors."""
    chosen = [0]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(int((vectors @ vectors[chosen].T).max(1).argmin()))
    centres = vectors[chosen]
    for _ in range(rounds):
        near = (vectors @ centres.T).argmax(1)
        sums = np.stack([vectors[near == c].sum(0) if (near == c).any() else centres[c] for c in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


def fit_languages(texts: list[str], languages: list[str], centroids: int = 3, rejected_share: float = 0.005) -> LanguageModel:
    counts, letters = gram_counts(texts)
    counts, known = counts[letters], np.array(languages, object)[letters]
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    vectors, names = unit_vectors(counts, idf), sorted(set(known))
    centres, owner, reach = [np.zeros((0, DIMENSIONS), np.float32)], [], []
    for i, name in enumerate(names):
        own = vectors[known == name]
        found = cluster(own, centroids)
        likeness = own @ found.T
        for c in range(len(found)):
            near = likeness[likeness.argmax(1) == c, c]
            owner.append(i)
            reach.append(np.quantile(near, rejected_share) if len(near) else 1.0)
        centres.append(found)
    return LanguageModel(names, idf, np.concatenate(centres), np.array(owner, int), np.array(reach))


def learn_languages(docs: DataFrame, per_language: int = 1000, centroids: int = 3) -> LanguageModel:
    """Fit on about ``per_language`` documents of each language of ``docs (doc_id, text, lang)``.

    A hash of the id decides, so the sample is the same in every run and no language is
    gathered in one task. Rows without a language or an id are left out.
    """
    known = docs.select("doc_id", "text", "lang").where("doc_id IS NOT NULL AND lang IS NOT NULL")
    # One row per language.
    shares = F.broadcast(known.groupBy("lang").agg((F.lit(per_language) / F.count("*")).alias("share")))
    chosen = known.join(shares, "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.col("share") * (1 << 30))
    rows = sorted((r.doc_id, r.lang, r.text or "") for r in chosen.collect())
    return fit_languages([text for _, _, text in rows], [lang for _, lang, _ in rows], centroids)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` of every document of ``docs (doc_id, text)``.

    ``score`` is the cosine to the nearest centroid. A text that is null or has no
    letter is ``und`` with score 0, as is every text if no language was learned. Equal
    distances go to the language that comes first in order of its name.
    """
    def identify(batches):
        for rows, texts in text_blocks(batches):
            for first in range(0, len(texts), 128):
                counts, letters = gram_counts(texts[first:first + 128])
                if not len(model.centroids):
                    letters[:] = False
                likeness = unit_vectors(counts, model.idf) @ model.centroids.T if len(model.centroids) else np.zeros((len(counts), 1))
                near = likeness.argmax(1)
                score = np.where(letters, np.clip(likeness[np.arange(len(near)), near], 0, 1), 0.0)
                names = [model.languages[model.owner[c]] if known else UNDETERMINED for c, known in zip(near, letters, strict=True)]
                rejected = ~letters if not len(model.centroids) else ~letters | (score < model.reach[near])
                yield batch_of(PREDICTIONS, rows.column(0).slice(first, len(names)), names, score.astype(float), rejected)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(identify, "doc_id long, lang_pred string, score double, rejected boolean")
