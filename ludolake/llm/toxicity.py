"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

A text that nobody marked may be toxic all the same, so it is not a negative
example.  Non-negative positive-unlabelled learning corrects for that: the share
of toxic texts (the class prior) tells how much of the loss on unlabelled texts
comes from hidden toxic ones, which is taken off again; where a small sample
would push the rest below zero, the step goes the other way instead.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.llm.licenses import split_words
from ludolake.llm.tables import Scratch, map_batches


#: Lengths in bytes of the word beginnings that count as features, so that inflected forms share their stem.
STEMS = (4, 5, 6, 7)


def text_features(text: str) -> set[bytes]:
    """The words of a text and their beginnings."""
    words = set(split_words(text))
    return words.union(*[{w[:n] for w in words if len(w) > n} for n in STEMS])


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over the words and stems that a text contains."""

    weights: dict[bytes, float]
    bias: float

    def score(self, text: str) -> float:
        """How likely the text is toxic, from 0 to 1."""
        # In one order, so that equal texts get equal sums.
        known = sorted(self.weights.keys() & text_features(text)) if self.weights else []
        return float(1 / (1 + np.exp(-self.bias - sum(self.weights[f] for f in known))))


def fit_positive_unlabelled(positive: list[np.ndarray], unlabelled: list[np.ndarray], features: int, prior: float,
                            steps: int = 300, rate: float = 0.05, decay: float = 5e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear classifier, by Adam on the non-negative risk with the logistic loss.

    A text is an array of the features it has.  The bias is learned as one more
    feature that every text has.
    """
    weights, first, second = np.zeros(features + 1), np.zeros(features + 1), np.zeros(features + 1)
    weights[-1] = np.log(prior / (1 - prior))

    def packed(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return (np.concatenate([x for text in texts for x in (text, [features])]).astype(np.int64),
                np.fromiter(map(len, texts), np.int64, len(texts)) + 1)

    def risk(texts: tuple[np.ndarray, np.ndarray], sign: float) -> tuple[float, np.ndarray]:
        """Mean loss and its gradient if all texts were of class ``sign``."""
        flat, sizes = texts
        z = sign * np.add.reduceat(weights[flat], np.cumsum(sizes) - sizes)
        slope = -sign / (1 + np.exp(np.clip(z, -60, 60))) / len(sizes)
        return float(np.logaddexp(0, -z).mean()), np.bincount(flat, np.repeat(slope, sizes), features + 1)

    seen, rest = packed(positive), packed(unlabelled)
    for step in range(1, steps + 1):
        (_, as_toxic), (hidden, hidden_slope), (other, other_slope) = risk(seen, 1), risk(seen, -1), risk(rest, -1)
        corrected = other_slope - prior * hidden_slope
        slope = prior * as_toxic + corrected if other >= prior * hidden else -corrected
        slope[:-1] += decay * weights[:-1]
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def _share(rows: DataFrame, key: str, most: int, name: str) -> DataFrame:
    """About ``most`` rows at most, chosen by a hash of the key; all of them where there are fewer."""
    n = rows.count()
    return rows if n <= most else rows.where(F.xxhash64(F.col(key), F.lit(name)) < hash_below(most / n))


def hash_below(share: float) -> int:
    """The number that this share of all 64-bit hashes lies below, however small the share."""
    return int(share * 2.0**64) - 2**63


def train_toxicity(documents: DataFrame, labels: DataFrame, key: str, text: str, label: str, learn_from: Column,
                   most_toxic: int = 5_000, most_unlabelled: int = 10_000, least_texts: int = 3, least_gain: float = 30.0,
                   most_features: int = 20_000) -> ToxicityModel:
    """Fit the model on rows where ``learn_from`` holds (a condition on the key).

    At most about ``most_toxic`` confirmed toxic texts and ``most_unlabelled``
    others are read, however large the tables are; the class prior comes from all
    labels that may be learned from.  Features are the words and stems that at
    least ``least_texts`` toxic texts have and that are more frequent there than
    elsewhere by a log-likelihood ratio of ``least_gain``, the clearest
    ``most_features`` of them.  Without toxic examples every text gets the same
    low score.
    """
    judged = labels.where(learn_from & F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, label)
    total, toxic = judged.agg(F.count("*"), F.coalesce(F.sum(F.when(F.col(label) == 1, 1)), F.lit(0))).first()
    if not toxic:
        return ToxicityModel({}, float(np.log(0.01 / 0.99)))
    prior = min(max(toxic / total, 1e-4), 0.9)
    confirmed = _share(judged.where(F.col(label) == 1).select(key).distinct(), key, most_toxic, "toxic")
    # Drawn from all texts, confirmed ones included: only then is the prior the share of toxic texts among them.
    others = _share(documents.where(learn_from & F.col(key).isNotNull()).select(key), key, most_unlabelled, "unlabelled")
    # The two choices bound what is broadcast.
    chosen = F.broadcast(confirmed.withColumn("toxic", F.lit(1)).unionByName(others.distinct().withColumn("toxic", F.lit(0))))

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [sorted(text_features(t.as_py())) for t in batch.column(1)]
        return pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.binary()))], ["toxic", "features"])

    texts = documents.where(F.col(text).isNotNull()).select(key, text).join(chosen, key).select("toxic", text)
    sample = Scratch(documents.sparkSession, "toxicity").keep(map_batches(texts, encode, "toxic int, features array<binary>"), "sample")
    n, p = (int(x or 0) for x in sample.agg(F.count("*"), F.sum("toxic")).first())
    if not 0 < p < n:
        return ToxicityModel({}, float(np.log(prior / (1 - prior))))
    has, seen = F.col("has"), F.col("seen")  # toxic texts, and all texts, with the feature

    def gain(part: Column, whole: int, expected: Column) -> Column:
        return F.when(part > 0, part * F.log(part / (expected * whole))).otherwise(0.0)

    rest = (F.lit(n) - seen) / n
    ratio = 2 * (gain(has, p, seen / n) + gain(seen - has, n - p, seen / n) + gain(p - has, p, rest) + gain(n - p - seen + has, n - p, rest))
    clearest = (sample.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
                .agg(F.sum("toxic").alias("has"), F.count("*").alias("seen"))
                .where((has >= least_texts) & (has * n > seen * p)).withColumn("gain", ratio).where(F.col("gain") >= least_gain)
                .orderBy(F.desc("gain"), "feature").limit(most_features).select("feature").collect())
    index = {bytes(r["feature"]): i for i, r in enumerate(clearest)}

    def number(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [sorted(index[f] for f in found.as_py() if f in index) for found in batch.column(1)]
        return pa.record_batch([batch.column(0), pa.array(rows, pa.list_(pa.int32()))], ["toxic", "features"])

    table = map_batches(sample, number, "toxic int, features array<int>").toArrow()
    by_class = {0: [], 1: []}
    for kind, features in zip(table["toxic"].to_pylist(), table["features"].to_pylist(), strict=True):
        by_class[kind].append(np.asarray(features, np.int64))
    weights, bias = fit_positive_unlabelled(by_class[1], by_class[0], len(index), prior)
    return ToxicityModel({f: float(weights[i]) for f, i in index.items()}, bias)


def score_toxicity(df: DataFrame, key: str, text: str, model: ToxicityModel) -> DataFrame:
    """Per row: the key and ``score``, from 0 to 1; a null text counts as empty."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = [shared.value.score(t.as_py() or "") for t in batch.column(1)]
        return pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], ["record", "score"])

    kind = df.schema[key].dataType.simpleString()
    return map_batches(df.select(F.col(key).alias("record"), F.col(text).alias("text")), score,
                       f"record {kind}, score double").withColumnRenamed("record", key)


def drop_toxic(df: DataFrame, text: str, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows, with all their columns, whose text scores below ``threshold``; a null text counts as empty."""
    shared, column = df.sparkSession.sparkContext.broadcast(model), df.columns.index(text)

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array([shared.value.score(t.as_py() or "") < threshold for t in batch.column(column)], pa.bool_()))

    return map_batches(df, keep, df.schema)
