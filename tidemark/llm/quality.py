"""Quality classifier learned from trusted positives and unlabelled text.

Only documents known to be good are used as labels; everything else is
unlabelled and holds good and bad text.  The share of good text in it (the
class prior) is estimated first, then a small network minimises the
non-negative unbiased risk: the loss of the positives as positives, plus the
loss of the unlabelled rows as negatives minus the part of it that the
positives among them account for, never below zero.

A score depends on the text alone: shares of character kinds and how words repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shared import drawn, load

#: About so many rows of each kind are drawn for training, at any size of the input.
POSITIVES, UNLABELLED = 10_000, 20_000
#: A document is taken as good from this score on.
THRESHOLD = 0.7
#: The estimated class prior is an upper bound; the share of it that is used was
#: chosen on labels that are not held out.
PRIOR_SHARE = 0.96

UPPER, LOWER, DIGITS = slice(0x41, 0x5B), slice(0x61, 0x7B), slice(0x30, 0x3A)
#: ASCII punctuation whose number per word is looked at by character.
MARKS = np.frombuffer(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", np.uint8)


def features(text: str | None) -> np.ndarray:
    """A text as numbers; all zero for null, empty and blank texts."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return np.zeros(10 + len(MARKS))
    kinds = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    letters = max(1, kinds[UPPER].sum() + kinds[LOWER].sum())
    n = len(words)
    repeats = sum(map(eq, words, words[1:])) / n
    return np.concatenate(([
        1.0, kinds[UPPER].sum() / letters, kinds[DIGITS].sum() / len(data), kinds[0x80:].sum() / len(data),
        len(set(words)) / n, repeats, np.sqrt(repeats), kinds[10] / n, min(len(data) / n, 50) / 10, np.log(n) / 10,
    ], np.sqrt(kinds[MARKS] / n)))


class Network:
    """One hidden layer over standardised features; its output is the log-odds of good text."""

    HIDDEN, STEPS, RATE, DECAY = 16, 300, 0.02, 1e-4

    def __init__(self, sample: np.ndarray, seed: int = 7):
        self.mean, self.scale = sample.mean(0), sample.std(0) + 0.02
        draw = np.random.default_rng(seed)
        self.weights = [draw.normal(0, 0.3, (sample.shape[1], self.HIDDEN)), np.zeros(self.HIDDEN),
                        draw.normal(0, 0.3, self.HIDDEN), np.zeros(1)]

    def standard(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8)

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh(self.standard(x) @ w1 + b1) @ w2 + b2[0]

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x), -30, 30)))

    def fit(self, x: np.ndarray, slope: Callable[[np.ndarray], np.ndarray]) -> Network:
        """Adam steps on all rows; ``slope`` gives the risk's derivative by each row's score."""
        x = self.standard(x)
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        for step in range(1, self.STEPS + 1):
            w1, b1, w2, b2 = self.weights
            hidden = np.tanh(x @ w1 + b1)
            g = slope(1 / (1 + np.exp(-np.clip(hidden @ w2 + b2[0], -30, 30))))
            back = np.outer(g, w2) * (1 - hidden**2)
            grads = [x.T @ back + self.DECAY * w1, back.sum(0), hidden.T @ g + self.DECAY * w2, np.array([g.sum()])]
            for i, (grad, (m, v)) in enumerate(zip(grads, moments)):
                m += 0.1 * (grad - m)
                v += 0.001 * (grad**2 - v)
                self.weights[i] = self.weights[i] - self.RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return self


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good text among the unlabelled.

    A first network tells positives from unlabelled rows on one half of both.
    On the other half, among rows above a score, unlabelled rows are at least
    as frequent as the prior times the positives; the bound is tightest where
    nearly all of them are good.
    """
    p, u = positives[::2], unlabelled[::2]
    slope = lambda s: np.concatenate(((s[:len(p)] - 1) / len(p), s[len(p):] / len(u))) / 2
    first = Network(np.vstack((p, u))).fit(np.vstack((p, u)), slope)
    held_p, held_u = first.logits(positives[1::2]), first.logits(unlabelled[1::2])
    cuts = np.quantile(held_p, np.linspace(0, 0.9, 46))
    share_p = np.array([(held_p >= c).mean() for c in cuts])
    share_u = np.array([(held_u >= c).mean() for c in cuts])
    doubt = np.sqrt(1 / len(held_p)) + np.sqrt(1 / len(held_u))
    best = int(np.argmin((share_u + doubt) / share_p))
    return float(np.clip(share_u[best] / share_p[best], 0.05, 0.98))


def train(positives: np.ndarray, unlabelled: np.ndarray) -> Network:
    """Minimise the non-negative risk on feature rows of both kinds."""
    prior = PRIOR_SHARE * estimate_prior(positives, unlabelled)
    n = len(positives)

    def slope(s: np.ndarray) -> np.ndarray:
        p, u = s[:n], s[n:]
        as_negative = -np.log(np.clip(1 - u, 1e-12, 1)).mean() + prior * np.log(np.clip(1 - p, 1e-12, 1)).mean()
        sign = 1.0 if as_negative >= 0 else -1.0  # below zero the fit has gone too far and steps back
        of_positives = prior * (p - 1) * (sign > 0) - sign * prior * p
        return np.concatenate((of_positives / n, sign * u / len(u)))

    rows = np.vstack((positives, unlabelled))
    return Network(unlabelled).fit(rows, slope)


def _sample(docs: DataFrame, rows: int) -> np.ndarray:
    """Features of about ``rows`` documents, chosen by a hash of their id and text length."""

    @F.arrow_udf("array<double>")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([features(t) for t in texts.to_pylist()], pa.list_(pa.float64()))

    share = min(1.0, rows / max(1, docs.count()))
    key = F.xxhash64("doc_id", F.length("text"))
    chosen = docs.where(drawn(key, share)).select(key.alias("key"), extract("text").alias("x"))
    found = sorted((r.key, r.x) for r in chosen.collect())
    return np.array([x for _, x in found])


def quality_model(docs: DataFrame, good: DataFrame) -> Network | None:
    """Train on ``docs`` (doc_id, text) and the ids of trusted good ones in ``good`` (doc_id).

    Rows are drawn by hash, about ``POSITIVES`` and ``UNLABELLED`` of them.
    Without any positive or unlabelled row there is nothing to learn: None.
    """
    docs = docs.select("doc_id", "text")
    trusted = docs.join(good.select("doc_id").distinct(), "doc_id", "left_semi")
    positives, unlabelled = _sample(trusted, POSITIVES), _sample(docs, UNLABELLED)
    return train(positives, unlabelled) if min(len(positives), len(unlabelled)) >= 4 else None


def quality_score(spark: SparkSession, model: Network | None) -> Callable[[Column], Column]:
    """A column function giving the chance, 0 to 1, that a text is good; without a model all are taken as good."""
    shared = spark.sparkContext.broadcast(model and (model.mean, model.scale, model.weights))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        net = None
        if shared.value:
            net = Network.__new__(Network)
            net.mean, net.scale, net.weights = shared.value
        for texts in batches:
            rows = [features(t) for t in texts.to_pylist()]
            yield pa.array(net.scores(np.array(rows)) if net and rows else np.ones(len(rows)), pa.float64())

    return score


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``quality_score``, learned from the labels (doc_id, quality) of documents not held out.

    A document is held out if the CRC-32 of its id leaves remainder 2 when
    divided by four.  Null ids are never labelled.  Labels other than 1 and
    repeated labels do not matter.  A column of that name is replaced.
    """
    good = labels.where((F.col("quality") == 1) & ~held_out())
    model = quality_model(docs, good)
    return docs.withColumn("quality_score", quality_score(docs.sparkSession, model)("text"))


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, whether its label was held out, and the decision at ``THRESHOLD``."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_documents(docs, load(spark, tables_dir, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"))
