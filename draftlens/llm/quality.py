"""A document quality classifier on random-indexing word vectors.

Every word has a fixed sparse random index vector.  Its word vector is the sum
of the index vectors of all documents it occurs in, gathered over the whole
corpus, so words of similar documents get similar vectors.  A document is the
mean and the spread of its words' vectors; a two-layer network scores it, and
a temperature fitted on documents kept out of training calibrates the score.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.sources.tables import read_table

ROWS = 1 << 13
DIMS = 32
SLICES = 32
REPEATED = 0
DOCS_AT_ONCE = 64
TRAINING_DOCS = 12_000
REJECT_BELOW = 0.3
WORD = re.compile(r"\w+|[^\w\s]+")


class WordRows(dict):
    """The row of each word in the vector tables; words share a row when their hashes do."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        row = self[word] = zlib.crc32(word.encode("utf-8", "replace")) % ROWS
        return row


def word_counts(texts: Iterator[pa.Array]) -> Iterator[Iterator[np.ndarray]]:
    """For each Arrow batch of whole texts, one matrix of (document, word row) counts after another.

    Each matrix covers at most DOCS_AT_ONCE documents; null texts have no words.

    A word that repeats one of the two before it counts as the word REPEATED.
    """
    rows = WordRows()

    def counts_of(part: pa.Array) -> np.ndarray:
        counts = np.zeros((len(part), ROWS), dtype=np.float32)
        for at, text in enumerate(part):
            if words := WORD.findall(text.as_py() or ""):
                found = np.fromiter(map(rows.__getitem__, words), np.int64, len(words))
                again = found.copy()
                for back in (1, 2):
                    again[back:][found[back:] == found[:-back]] = REPEATED
                counts[at] = np.bincount(again, minlength=ROWS)
        return counts

    for batch in texts:
        yield (counts_of(batch.slice(start, DOCS_AT_ONCE)) for start in range(0, len(batch), DOCS_AT_ONCE))


def index_vectors(seed: int = 11) -> np.ndarray:
    """Sparse random vectors of -1, 0 and 1, one per row."""
    return np.random.default_rng(seed).choice(np.float32([-1, 0, 0, 0, 0, 1]), (ROWS, DIMS))


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Unit word vectors from the contexts of all ``docs``; the table's size is fixed by its rows and dimensions."""

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, total = index_vectors(), np.zeros((ROWS, DIMS), dtype=np.float64)
        for counted in word_counts(b.column(0) for b in batches):
            for counts in counted:
                weights = np.log1p(counts)
                documents = weights @ index
                documents /= np.linalg.norm(documents, axis=1, keepdims=True) + 1e-9
                total += weights.T @ documents
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(SLICES), pa.int32()), pa.array(list(total.reshape(SLICES, -1)), pa.list_(pa.float64()))],
            ["slice", "sums"])

    summed = docs.select(text_col).mapInArrow(contexts, "slice int, sums array<double>").groupBy("slice").agg(
        vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")).orderBy("slice").collect()
    found = np.array([r["sums"] for r in summed] or np.zeros((ROWS, DIMS))).reshape(ROWS, DIMS)
    found /= np.linalg.norm(found, axis=1, keepdims=True) + 1e-9
    found -= found.mean(axis=0)
    return (found / (np.linalg.norm(found, axis=1, keepdims=True) + 1e-9)).astype(np.float32)


def pooled(counts: np.ndarray, vectors: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Per document the mean and spread of its word vectors, and the mean of its index vectors; zeros without words."""
    total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    mean = counts @ vectors / total
    spread = np.sqrt(np.maximum(counts @ vectors**2 / total - mean**2, 0))
    return np.hstack((mean, spread, counts @ index / total))


@dataclass
class QualityModel:
    """Word vectors and a network of one hidden layer whose output is divided by ``temperature``."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        hidden = np.tanh((features - self.centre) / self.scale @ self.layers[0] + self.layers[1])
        return (hidden @ self.layers[2] + self.layers[3])[:, 0]

    def score(self, text: Column) -> Column:
        """Probability that a text is of good quality; null and blank texts are scored as texts without words."""
        model = self

        @F.arrow_udf("double")
        def scores(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            index = index_vectors()
            for counted in word_counts(texts):
                found = [model.logits(pooled(c, model.vectors, index)) / model.temperature for c in counted]
                yield pa.array(1 / (1 + np.exp(-np.clip(np.concatenate([[], *found]), -50, 50))), pa.float64())

        return scores(text)


def _log_loss(logits: np.ndarray, good: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, np.where(good, -logits, logits))))


def fit_network(features: np.ndarray, good: np.ndarray, vectors: np.ndarray, hidden: int = 32, epochs: int = 40,
                rate: float = 0.01, seed: int = 3) -> QualityModel:
    """Train on nine tenths of the rows with Adam, then fit the temperature on the rest.

    With labels of one kind only, or none, every text gets that kind's share.
    """
    random = np.random.default_rng(seed)
    width = 3 * DIMS
    if len(set(good.tolist())) < 2:
        share = 0.5 if not len(good) else float(np.clip(good.mean(), 0.01, 0.99))
        flat = [np.zeros((width, hidden)), np.zeros(hidden), np.zeros((hidden, 1)), np.log([share / (1 - share)])]
        return QualityModel(vectors, np.zeros(width), np.ones(width), flat)
    order = random.permutation(len(good))
    kept_out, train = order[: len(order) // 10], order[len(order) // 10 :]
    layers = [random.normal(0, width**-0.5, (width, hidden)), np.zeros(hidden),
              random.normal(0, hidden**-0.5, (hidden, 1)), np.zeros(1)]
    model = QualityModel(vectors, features[train].mean(axis=0), features[train].std(axis=0) + 1e-6, layers)
    inputs, step = (features - model.centre) / model.scale, 0
    mean, square = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(train), max(1, len(train) // 256)):
            inner = np.tanh(inputs[batch] @ layers[0] + layers[1])
            error = (1 / (1 + np.exp(-(inner @ layers[2] + layers[3]))) - good[batch, None]) / len(batch)
            back = error @ layers[2].T * (1 - inner**2)
            slopes = [inputs[batch].T @ back + 1e-4 * layers[0], back.sum(axis=0),
                      inner.T @ error + 1e-4 * layers[2], error.sum(axis=0)]
            step += 1
            for i, slope in enumerate(slopes):
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                square[i] = 0.999 * square[i] + 0.001 * slope**2
                layers[i] -= rate * mean[i] / (1 - 0.9**step) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
    if len(kept_out):
        logits = model.logits(features[kept_out])
        model.temperature = min(np.geomspace(0.5, 8, 41), key=lambda t: _log_loss(logits / t, good[kept_out] == 1))
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", training_docs: int = TRAINING_DOCS) -> QualityModel:
    """Fit on ``labels`` (``id_col``, ``label_col`` of 0 or 1).

    Word vectors come from all ``docs``.  The network is fitted on at most
    ``training_docs`` labelled documents, those with the smallest identifier
    hashes; rows with null labels or identifiers teach nothing.
    """
    vectors = word_vectors(docs, text_col)
    chosen = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("__id"), F.col(label_col).alias("__good")).orderBy(
        F.xxhash64("__id"), "__id").limit(training_docs)

    @F.arrow_udf("array<float>")
    def features(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = index_vectors()
        for counted in word_counts(texts):
            yield pa.array([x for c in counted for x in pooled(c, vectors, index)], pa.list_(pa.float32()))

    # The chosen labels are at most training_docs rows.
    rows = docs.join(F.broadcast(chosen), docs[id_col] == chosen["__id"]).select(
        "__id", "__good", features(F.col(text_col)).alias("features")).toArrow().sort_by("__id")
    matrix = np.array(rows["features"].to_pylist(), dtype=np.float64).reshape(-1, 3 * DIMS)
    return fit_network(matrix, rows["__good"].to_numpy().astype(np.float64), vectors)


def kept_out(id_col: str = "doc_id", parts: int = 5, part: int = 0) -> Column:
    """Whether a document belongs to the fold that no model learns labels from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part, F.lit(False))


def drop_low_quality(docs: DataFrame, labels: DataFrame, reject_below: float = REJECT_BELOW) -> DataFrame:
    """``docs`` without those that a model fitted on the labels outside the kept-out fold scores too low."""
    model = fit_quality(docs, labels.where(~kept_out()))
    return docs.where(model.score(F.col("text")) >= reject_below)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score; a fifth of the documents, by identifier hash, is held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, data_dir, "labels").where(~kept_out()))
    return docs.select("doc_id", kept_out().alias("held_out"), model.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= REJECT_BELOW).cast("int"))
