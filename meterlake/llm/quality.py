"""Text quality by nearest-neighbour voting over latent-semantic vectors.

A text is described by its words, by their shapes (case, digits, marks around them, repeats of the word before) and
by how shapes follow each other.  Words are hashed to a fixed number of terms, so no vocabulary is kept.  The terms
are weighted, reduced by a singular value decomposition and compared with labelled texts by cosine; the nearest ones
vote with their similarity.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.common import Memo, forget_all_but

SHAPES, NEIGHBOURS, LATENT, BLOCK = 24, 25, 48, 256
#: After the shapes and pairs of shapes: repeats of the word before, share of different words, length.
REPEATS, VARIETY, LENGTH = SHAPES + SHAPES ** 2, SHAPES + SHAPES ** 2 + 1, SHAPES + SHAPES ** 2 + 9
#: Last the words themselves, without case and marks.
WORDS, HASHED = LENGTH + 24, 2048
TERMS = WORDS + HASHED


def word_shape(word: str) -> int:
    """Letters' case (4 kinds), with or without digits, and nothing, common or other marks: 24 shapes."""
    letters = "".join(filter(str.isalpha, word))
    case = 0 if not letters else 1 if letters.islower() else 2 if len(letters) > 1 and letters.isupper() else 3
    marks = [c for c in word if not c.isalnum()]
    mark = 0 if not marks else 1 if len(marks) == 1 and marks[0] in ".,;:!?'\"-()" else 2
    return case * 6 + any(map(str.isdigit, word)) * 3 + mark


def word_terms(word: str) -> int:
    """The word's shape and, in steps of ``SHAPES``, its hashed letters and digits; 0 of these for marks alone."""
    plain = "".join(filter(str.isalnum, word.lower()))
    return word_shape(word) + SHAPES * (1 + zlib.crc32(plain.encode()) % HASHED if plain else 0)


_terms = Memo(word_terms, 150_000)


def term_counts(text: str | None) -> np.ndarray:
    """Damped counts of a text's terms; an empty text has only its length."""
    words = (text or "").split()
    counts = np.zeros(TERMS, np.float32)
    if words:
        hashed, shapes = np.divmod(np.fromiter(map(_terms.__getitem__, words), np.int64, len(words)), SHAPES)
        counts[:SHAPES] = np.bincount(shapes, minlength=SHAPES)
        counts[SHAPES:REPEATS] = np.bincount(shapes[1:] * SHAPES + shapes[:-1], minlength=SHAPES ** 2)
        counts[WORDS:] = np.bincount(hashed, minlength=HASHED + 1)[1:]
        counts[:REPEATS] *= 100 / len(words)
        counts[WORDS:] *= 100 / len(words)
        repeats = sum(map(str.__eq__, words, words[1:])) / len(words)
        counts[REPEATS] = 100 * repeats
        counts[VARIETY + int(7.99 * len(set(words)) / len(words))] = 10
    counts[LENGTH + min(23, len(words).bit_length())] = 1
    return np.log1p(counts)


@dataclass
class QualityModel:
    """Term weights, projection to latent vectors, and the labelled vectors with their labels."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def latent(self, counts: np.ndarray) -> np.ndarray:
        vectors = counts @ (self.weights[:, None] * self.projection)
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Share of the nearest labelled texts, weighted by similarity, that are of good quality."""
        scores = np.empty(len(texts))
        for at in range(0, len(texts), BLOCK):
            cosines = self.latent(np.stack([*map(term_counts, texts[at:at + BLOCK])])) @ self.vectors.T
            k = min(NEIGHBOURS, cosines.shape[1])
            near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            votes = np.maximum(np.take_along_axis(cosines, near, 1), 1e-6) ** 8
            scores[at:at + BLOCK] = (votes * self.labels[near]).sum(1) / votes.sum(1)
        return scores.clip(0, 1)


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 6000,
                key: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel | None:
    """Learn from at most ``max_rows`` labelled documents, those whose keys have the smallest hashes.

    Their terms are counted in Spark; the driver decomposes one small matrix.  Rows of ``labels`` with a null key
    or label teach nothing; null and empty texts teach by their length.  None if nothing is left to learn from.
    """
    chosen = (labels.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label"))
              .where("key is not null and label is not null").orderBy(F.xxhash64("key"), "key", "label").limit(max_rows))
    counts = F.pandas_udf(lambda texts: pd.Series([zlib.compress(term_counts(t).tobytes()) for t in texts]), "binary")
    rows = (docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
            .join(F.broadcast(chosen), "key").select("key", "label", counts("text").alias("counts"))
            .toPandas().sort_values(["key", "label", "counts"]))
    if rows.empty:
        return None
    terms = np.empty((len(rows), TERMS), np.float32)
    for row, packed in zip(terms, rows["counts"], strict=True):
        row[:] = np.frombuffer(zlib.decompress(packed), np.float32)
    weights = np.log((1 + len(terms)) / (1 + (terms > 0).sum(0))).astype(np.float32) + 1
    # The singular vectors of the terms are the eigenvectors of their products, which are far quicker to get.
    _, axes = np.linalg.eigh((terms.T @ terms) * weights * weights[:, None])
    model = QualityModel(weights, axes[:, :-LATENT - 1:-1].copy(), np.empty(0), rows["label"].to_numpy())
    model.vectors = model.latent(terms)
    return model


def quality_score(spark: SparkSession, model: QualityModel | None):
    """Column function text -> score from 0 to 1, also for null and empty texts; without a model all score 0.5."""
    shared = spark.sparkContext.broadcast(model)  # max_rows vectors of LATENT numbers

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        forget_all_but(_terms)
        for texts in batches:
            parts = [shared.value.score(texts[at:at + BLOCK].to_pylist()) if shared.value else np.full(len(texts[at:at + BLOCK]), 0.5)
                     for at in range(0, len(texts), BLOCK)]
            yield pa.array(np.concatenate([np.empty(0), *parts]))

    return score
