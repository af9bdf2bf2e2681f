"""Quality classifier: labelled neighbours vote on every document.

Texts become latent-semantic vectors: counts of short character patterns, weighted by how rare a
pattern is and projected on the main directions of the labelled sample.  Each document is
compared with every labelled vector, and the nearest ones vote with their similarity.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TERMS = 1024
# Labelled documents that the vote is fitted on; their vectors are broadcast (64 floats each).
SAMPLE = 4096
DIRECTIONS = 64
NEIGHBOURS = 15
BLOCK = 512
# Characters looked at together, so that a very long text needs no more memory than others.
PIECE = 1 << 20

_WORD = re.compile(r"\S+")


def _shape_table() -> np.ndarray:
    """Letters count as upper or lower case, digits as one kind, other characters as themselves."""
    table = np.arange(65536, dtype=np.int64) % 251 + 4
    for code in range(65536):
        char = chr(code)
        if char.isspace():
            table[code] = 0
        elif char.isupper():
            table[code] = 1
        elif char.isalpha():
            table[code] = 2
        elif char.isdigit():
            table[code] = 3
    return table


_SHAPES: list[np.ndarray] = []


def term_counts(text: str | None) -> np.ndarray:
    """Counts of the text's terms: patterns of four character shapes, and words said twice in a row."""
    if not _SHAPES:
        _SHAPES.append(_shape_table())
    counts = np.zeros(TERMS, dtype=np.float32)
    text = text or ""
    for start in range(0, len(text), PIECE):
        piece = text[start:start + PIECE]
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        shapes = _SHAPES[0][np.minimum(codes, 65535)]
        if len(shapes) >= 4:
            grams = ((shapes[:-3] * 255 + shapes[1:-2]) * 255 + shapes[2:-1]) * 255 + shapes[3:]
            counts += np.bincount(grams * 2654435761 % 4294967291 % (TERMS - 2), minlength=TERMS)
        words = _WORD.findall(piece)
        repeats = sum(a == b for a, b in zip(words, words[1:]))
        counts[TERMS - 2] += 8 * repeats
        counts[TERMS - 1] += len(words)
    return counts


@dataclass(frozen=True)
class QualityModel:
    """What scoring needs: term weights, projection, unit vectors and labels of the sample."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, counts: np.ndarray) -> np.ndarray:
        """Unit latent vectors of term counts; a text without terms gives a zero vector."""
        total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
        latent = np.sqrt(counts / total) * self.weights @ self.directions
        length = np.linalg.norm(latent, axis=1, keepdims=True)
        return latent / np.where(length > 0, length, 1)

    def vote(self, latent: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled vectors, each weighted by its cosine."""
        near = min(NEIGHBOURS, len(self.labels))
        cosine = latent @ self.vectors.T
        best = np.argpartition(-cosine, near - 1, axis=1)[:, :near]
        # Sharpened, so that a close neighbour outweighs several distant ones.
        weight = np.clip(np.take_along_axis(cosine, best, axis=1), 0, 1) ** 8
        total = weight.sum(axis=1)
        share = (weight * self.labels[best]).sum(axis=1) / np.where(total > 0, total, 1)
        return np.clip(np.where(total > 0, share, self.labels.mean()), 0, 1)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit on ``sample`` labelled documents at most, taken by a hash of doc_id.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (0 or 1).  Rows with a null in
    either label column are left out.  With no labelled document every score is 1.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
              .select("doc_id", F.col("quality").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample))
    counts = F.pandas_udf(lambda texts: texts.map(lambda t: term_counts(t).tobytes()), "binary")
    # The sample has ``sample`` small rows at most.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "label", counts("text").alias("counts")).toPandas()
            .sort_values(["doc_id", "label", "counts"]))
    if rows.empty:
        rows = pd.DataFrame({"label": [1.0], "counts": [np.zeros(TERMS, np.float32).tobytes()]})
    terms = np.stack([np.frombuffer(x, np.float32) for x in rows["counts"]]).astype(np.float64)
    weights = np.log((1 + len(terms)) / (1 + (terms > 0).sum(axis=0))) + 1
    shares = np.sqrt(terms / np.maximum(terms.sum(axis=1, keepdims=True), 1)) * weights
    _, vectors = np.linalg.eigh(shares.T @ shares)
    model = QualityModel(weights.astype(np.float32),
                         vectors[:, ::-1][:, :DIRECTIONS].astype(np.float32),
                         np.zeros((0, DIRECTIONS), np.float32), rows["label"].to_numpy(np.float32))
    return QualityModel(model.weights, model.directions,
                        model.project(terms.astype(np.float32)), model.labels)


def quality_score(model: QualityModel, text: Column | str) -> Column:
    """Score from 0 to 1 of a text column, higher where label 1 is likelier.

    Null and empty texts have no neighbours and get the sample's mean label.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted = shared.value
        for texts in batches:
            out = [np.zeros(0)]
            for start in range(0, len(texts), BLOCK):
                block = texts.iloc[start:start + BLOCK]
                out.append(fitted.vote(fitted.project(np.stack([term_counts(t) for t in block]))))
            yield pd.Series(np.concatenate(out).astype(float))

    score.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(score, "double")(text)
