"""Language identification with averaged hashed subword embeddings.

A text is the average of the embeddings of its character sequences of one to three
letters, hashed to a fixed number of buckets; a linear softmax turns the average into
language probabilities. Both are trained together by stochastic gradient descent in numpy
on a bounded sample of labelled documents. Part of the sample is kept out of training to
calibrate the probabilities and to set the score below which a prediction is not relied on.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.llm.common import table, text_slices

BUCKETS = 8192
PER_LANGUAGE = 400  # labelled documents sampled for each language
LETTER = regex.compile(r"\p{L}").search
FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def subwords(text: str) -> np.ndarray:
    """The bucket of every run of one to three characters of the lower-cased text; ASCII signs,
    digits and white space count as one space character."""
    code = np.frombuffer(f" {text.lower()}  ".encode("utf-32-le", "replace"), np.uint32)
    code = np.where((code < 97) | ((code > 122) & (code < 170)), np.uint32(32), code)
    one = code[:-2] * FACTORS[0]
    two = (one ^ (one >> 15)) + code[1:-1] * FACTORS[1]
    three = (two ^ (two >> 13)) + code[2:] * FACTORS[2]
    mixed = np.concatenate([one, two, three])
    return ((mixed ^ (mixed >> 16)) * FACTORS[1]) >> np.uint32(32 - 13)


@dataclass
class Model:
    """Languages, each bucket's share in their logits, and the calibration."""

    languages: list[str]
    logits: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    least_score: float = 0.0

    def probabilities(self, average: np.ndarray) -> np.ndarray:
        z = self.sharpness * (average + self.bias)
        e = np.exp(z - z.max(-1, keepdims=True))
        return e / e.sum(-1, keepdims=True)

    def predict(self, text: str) -> tuple[str, float]:
        """The language of a text and its score; `und` and 0 when it has no letter."""
        if not self.languages or not LETTER(text):
            return "und", 0.0
        counts = np.bincount(subwords(text), minlength=BUCKETS).astype(np.float32)
        p = self.probabilities(counts @ self.logits / counts.sum())
        return self.languages[int(p.argmax())], float(min(p.max(), 1.0))


def train(features: np.ndarray, labels: np.ndarray, languages: list[str], size: int = 16, epochs: int = 30,
          rate: float = 20.0, seed: int = 1) -> Model:
    """Fit embeddings and softmax on rows of bucket shares, then calibrate on every fifth row."""
    rng = np.random.default_rng(seed)
    held = np.arange(len(labels)) % 5 == 4
    rows = np.flatnonzero(~held) if held.any() else np.arange(len(labels))
    embedding = rng.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    weight = rng.normal(0, 0.1, (size, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    target = np.eye(len(languages), dtype=np.float32)[labels]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(rows), max(1, len(rows) // 32)):
            x = features[batch]
            hidden = x @ embedding
            z = hidden @ weight + bias
            p = np.exp(z - z.max(1, keepdims=True))
            error = (p / p.sum(1, keepdims=True) - target[batch]) / len(batch)
            used = np.flatnonzero(x.any(0))
            embedding[used] -= step * (x[:, used].T @ (error @ weight.T))
            weight -= 0.05 * step * (hidden.T @ error)
            bias -= 0.005 * step * error.sum(0)
    model = Model(languages, embedding @ weight, bias)
    if held.any():
        average, truth = features[held] @ model.logits, labels[held]
        losses = []
        for model.sharpness in (grid := np.geomspace(0.1, 10, 41)):
            right = model.probabilities(average)[np.arange(len(truth)), truth]
            losses.append(-np.log(np.maximum(right, 1e-9)).mean())
        model.sharpness = float(grid[int(np.argmin(losses))])
        p = model.probabilities(average)
        score, correct = p.max(1), p.argmax(1) == truth
        # The lowest score from which on 99 % of the kept-out rows were right.
        order = np.argsort(-score)
        good = np.flatnonzero(np.cumsum(correct[order]) >= 0.99 * np.arange(1, len(order) + 1))
        model.least_score = float(score[order][good[-1]]) if len(good) else 1.0
    return model


def fit(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> Model:
    """A model of the languages in `labelled` (doc_id, text, lang), from about `per_language` whole
    documents of each; rows without a language or a letter teach nothing."""
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return Model([], np.zeros((BUCKETS, 0)), np.zeros(0))
    share = F.create_map(*[F.lit(x) for lang, n in sorted(sizes.items()) for x in (lang, per_language / n)])
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / (1 << 20)

    def shares(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for lang, text in zip(frame["lang"], frame["text"]):
                counts = np.bincount(subwords(text), minlength=BUCKETS)
                rows.append((lang, (counts / counts.sum()).astype("<f2").tobytes()))
            yield pd.DataFrame(rows, columns=["lang", "shares"])

    rows = (known.where(draw < share[F.col("lang")]).select("lang", "text")
            .mapInPandas(shares, "lang string, shares binary").limit(2 * per_language * len(sizes)).collect())
    languages = sorted({r["lang"] for r in rows})
    rows.sort(key=lambda r: (zlib.crc32(r["shares"]), r["lang"]))
    features = np.stack([np.frombuffer(r["shares"], "<f2") for r in rows]).astype(np.float32)
    return train(features, np.array([languages.index(r["lang"]) for r in rows]), languages)


def identify(documents: DataFrame, model: Model) -> DataFrame:
    """The language of every whole text of `documents` (doc_id, text).

    Returns doc_id, lang_pred, score (the calibrated probability, 0 to 1) and reliable (whether
    the score passes the rejection threshold). A text that is null or has no letter is `und`
    with score 0. Only the text is looked at; repeated rows are answered as often as they occur.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 4_000_000):
            found = [model.predict(text or "") for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "lang_pred": [lang for lang, _ in found], "score": [score for _, score in found],
                "reliable": [lang != "und" and score >= model.least_score for lang, score in found]})

    schema = "doc_id long, lang_pred string, score double, reliable boolean"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, kept out of training."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from the documents that are not held out."""
    documents = table(spark, folder, "documents")
    model = fit(documents.where(~F.coalesce(held_out(), F.lit(True))))
    return identify(documents, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score", "reliable")
