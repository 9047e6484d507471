"""Language identification with averaged hashed subword embeddings.

A document is the average of the embeddings of its byte 3-grams and 4-grams, hashed into a
fixed number of buckets; a linear softmax turns it into language probabilities.  Embeddings
and softmax are trained together by stochastic gradient descent on a bounded sample of
labelled documents.  Part of the sample is held back to fit the softmax temperature and
the confidence under which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.word_arrays import lowered_alphanumeric, slices, text_bytes, words_of

UNKNOWN = "und"


@dataclass
class Model:
    labels: list[str]
    embeddings: np.ndarray   # buckets x dimensions
    weights: np.ndarray      # dimensions x labels
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def probabilities(self, shares: np.ndarray) -> np.ndarray:
        return softmax(((shares @ self.embeddings) @ self.weights + self.bias) / self.temperature)


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z.astype(np.float64) - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def subword_shares(column: pa.Array, buckets: int) -> np.ndarray:
    """Row per document: the share of its subwords that falls in each hash bucket."""
    table = np.full(256, 32, np.uint32)  # all but letters counts as a space
    table[65:91] = np.arange(97, 123)
    table[97:123] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    data, bounds = text_bytes(column)
    b, n = table[data], len(bounds) - 1
    doc = np.repeat(np.arange(n), np.diff(bounds))
    counts = np.zeros(n * buckets)
    for size in (3, 4):
        if len(b) < size:
            continue
        gram = b[:len(b) - size + 1].copy()
        for k in range(1, size):
            gram = (gram << np.uint32(8)) | b[k:len(b) - size + 1 + k]
        pair = (b[:len(gram)] == 32) & (b[1:len(gram) + 1] == 32)  # runs of spaces say nothing
        kept = (doc[:len(gram)] == doc[size - 1:]) & ~pair
        hashed = (gram[kept] * np.uint32(2654435761 + 2 * size)) >> np.uint32(12)
        counts += np.bincount(doc[:len(gram)][kept] * buckets + hashed % buckets,
                              minlength=n * buckets)
    counts = counts.reshape(n, buckets)
    return (counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32)


def fit(shares: np.ndarray, labels: np.ndarray, dimensions: int = 16, epochs: int = 30,
        reject_share: float = 0.001, seed: int = 7) -> Model:
    """Train on four fifths of the rows; fit temperature and rejection on the rest."""
    rng = np.random.default_rng(seed)
    names, y = np.unique(labels, return_inverse=True)
    order = rng.permutation(len(y))
    held, train = order[:len(order) // 5], order[len(order) // 5:]
    params = [rng.normal(0, 1, (shares.shape[1], dimensions)).astype(np.float32),
              np.zeros((dimensions, len(names)), np.float32), np.zeros(len(names), np.float32)]
    squares = [np.full_like(p, 1e-8) for p in params]
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(train), max(1, len(train) // 32)):
            x = shares[rows]
            hidden = x @ params[0]
            error = softmax(hidden @ params[1] + params[2]).astype(np.float32)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= max(len(rows), 1)
            slopes = [x.T @ (error @ params[1].T), hidden.T @ error, error.sum(0)]
            for p, s, g in zip(params, squares, slopes):
                s += g * g  # step sizes shrink per parameter as its gradients add up
                p -= np.float32(0.1) * g / np.sqrt(s)
    model = Model(names.tolist(), *params)
    if len(held):
        losses = []
        for t in (temperatures := np.geomspace(0.1, 10, 41)):
            model.temperature = float(t)
            p = model.probabilities(shares[held])[np.arange(len(held)), y[held]]
            losses.append(-np.log(np.maximum(p, 1e-12)).mean())
        model.temperature = float(temperatures[int(np.argmin(losses))])
        p = model.probabilities(shares[held])
        right = p.max(1)[p.argmax(1) == y[held]]
        if len(right):
            model.least_score = float(np.quantile(right, reject_share))
    return model


def _sample(labelled: DataFrame, key: str, text: str, label: str, per_label: int) -> tuple[DataFrame, dict]:
    """(``label`` and ``text`` of about ``per_label`` usable rows of each label, row counts)."""
    usable = labelled.where(F.col(label).isNotNull() & F.col(text).rlike(r"\p{L}"))
    counts = {r[0]: r[1] for r in usable.groupBy(label).count().collect()}
    if not counts:
        return usable.select(F.col(label).alias("label"), F.col(text).alias("text")), counts
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, per_label / n)])
    unit = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return usable.where(unit < share[F.col(label)]).select(
        F.col(label).alias("label"), F.col(text).alias("text")), counts


def known_words(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang",
                per_label: int = 1000) -> np.ndarray:
    """Sorted hashes of the words that stand in two or more documents of a training sample.

    The sample is that of ``train``, so the number of words is bounded as well.
    """
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            w = long_words(b.column("text"))
            pairs = np.unique(np.stack([w[0].view(np.int64), w[1]]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0])], names=["word"])

    sample, _ = _sample(labelled, key, text, label, per_label)
    rows = sample.select("text").mapInArrow(words, "word long").groupBy("word").count().where("count > 1").collect()
    return np.sort(np.array([r.word for r in rows], np.int64).view(np.uint64))


def long_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and document numbers of all words of three or more bytes.

    Shorter ones are alike in many languages.
    """
    w = words_of(column, lowered_alphanumeric())
    long = w.end - w.start >= 3
    return w.hashes[long], w.doc[long]


def train(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang",
          per_label: int = 1000, buckets: int = 4096, reject_share: float = 0.001) -> Model:
    """Fit a model on a sample of about ``per_label`` documents of each label.

    The sample is chosen by a hash of the key, so it is the same on every run.  Rows with a
    null text or label, and texts without a letter, are not used.  Without any labelled row
    the model knows only the label ``und`` and rejects nothing but texts without a letter.
    """
    sample, counts = _sample(labelled, key, text, label, per_label)
    if not counts:
        return Model([UNKNOWN], np.zeros((buckets, 1), np.float32), np.zeros((1, 1), np.float32),
                     np.zeros(1, np.float32))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text", 1 << 20, 256):
            rows = subword_shares(b.column("text"), buckets).astype(np.float16)
            yield pa.RecordBatch.from_arrays(
                [b.column("label"), pa.array([r.tobytes() for r in rows], pa.binary())],
                names=["label", "shares"])

    rows = sample.mapInArrow(features, "label string, shares binary").collect()
    rows.sort(key=lambda r: (r.label, bytes(r.shares)))
    shares = np.stack([np.frombuffer(r.shares, np.float16) for r in rows]).astype(np.float32)
    return fit(shares, np.array([r.label for r in rows]), reject_share=reject_share)


def predict(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key, ``label``, ``score`` and ``rejected``.

    A null text, or one without a letter, gets the label ``und`` with score 0 and is
    rejected; other texts are rejected when their score is below the fitted limit.
    """
    buckets = len(model.embeddings)
    source = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                         F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.labels, UNKNOWN], dtype=object)
        for b in slices(batches, "text", 1 << 20, 256):
            p = model.probabilities(subword_shares(b.column("text"), buckets))
            letters = b.column("has_letter").to_numpy(zero_copy_only=False)
            score = np.where(letters, p.max(1), 0.0)
            best = np.where(letters, p.argmax(1), len(model.labels))
            yield pa.RecordBatch.from_arrays(
                [b.column("key"), pa.array(names[best], pa.string()), pa.array(score),
                 pa.array(~letters | (score < model.least_score))],
                names=["key", "label", "score", "rejected"])

    kind = docs.schema[key].dataType.simpleString()
    return source.mapInArrow(label, f"key {kind}, label string, score double, rejected boolean") \
        .withColumnRenamed("key", key)


def in_known_language(docs: DataFrame, model: Model, words: np.ndarray, text: str = "text",
                      share: float = 0.3) -> DataFrame:
    """Rows of ``docs`` in a language that the model knows, or in several; columns stay as they are.

    A text without a letter goes.  One that the model rejects stays only if at least ``share``
    of its longer words are ``known_words``: it then mixes known languages, which the model can't
    score high, or is a list of known words.
    """
    buckets = len(model.embeddings)

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, text, 1 << 20, 256):
            score = model.probabilities(subword_shares(b.column(text), buckets)).max(1)
            keep = score >= model.least_score
            doubtful = np.flatnonzero(~keep)
            if len(doubtful):
                hashes, doc = long_words(b.column(text).take(pa.array(doubtful)))
                seen = np.bincount(doc, np.isin(hashes, words), len(doubtful))
                keep[doubtful] = seen >= share * np.maximum(np.bincount(doc, minlength=len(doubtful)), 1)
            yield b.filter(pa.array(keep))

    return docs.where(F.col(text).rlike(r"\p{L}")).mapInArrow(known, docs.schema)


def held_out(key: str = "doc_id") -> Column:
    """True for the fifth of the documents that training never sees."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = predict(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), F.col("label").alias("lang_pred"),
                        "score", "rejected")
