"""Toxicity by a chain of linear classifiers over the words of a text.

Categories are predicted one after the other; each model sees which telling words a text
holds and the probabilities of the categories before it. To train a later model, those
probabilities come from earlier models that did not see the row (out of fold), so they look
as they will on new texts.

The categories are columns of the labels: first whether a document is of poor quality, then
whether it is toxic, which alone decides. A document may lack some of its labels; each model
learns from those that have its own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.llm.common import slices, utf8

#: Each category and the condition on the labels that it predicts, in the order of the chain.
LABELS = {"poor": "quality = 0", "toxic": "toxic = 1"}
CATEGORIES = tuple(LABELS)

TRAINING_ROWS = 20_000
TELLING_WORDS = 200  # for each category
LEAST_DOCUMENTS = 4
LEAST_SURPLUS = 3.0  # a category's documents with a word beyond the expected number, in standard deviations
FOLDS = 3
PENALTY = 1.0
THRESHOLD = 0.5

#: ASCII letters in lower case; other ASCII characters part words.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def word_set(text: bytes) -> set[bytes]:
    return set(text.translate(LETTERS).split())


def logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights, the intercept last, of an L2-penalised logistic regression, by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    penalty = np.full(x.shape[1], PENALTY)
    penalty[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = probability(x[:, :-1], weights)
        slope = x.T @ (p - y) + penalty * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -40, 40)))


@dataclass
class Chain:
    """A fitted chain: telling words and, for each category, the weights of words and of
    earlier categories. A chain without models gives probability 0."""

    words: list[bytes] = field(default_factory=list)
    models: list[np.ndarray] = field(default_factory=list)

    def features(self, texts: Iterable[set[bytes]]) -> np.ndarray:
        place = {w: i for i, w in enumerate(self.words)}
        known = place.keys()
        rows = [[place[w] for w in text & known] for text in texts]
        out = np.zeros((len(rows), len(place)))
        out[np.repeat(np.arange(len(rows)), list(map(len, rows))), [i for row in rows for i in row]] = 1
        return out

    def predict(self, x: np.ndarray) -> np.ndarray:
        """One column of probabilities for each category."""
        for weights in self.models:
            x = np.hstack([x, probability(x, weights)[:, None]])
        return x[:, len(self.words) :] if self.models else np.zeros((len(x), len(CATEGORIES)))


def fit_chain(words: list[bytes], x: np.ndarray, labels: np.ndarray) -> Chain:
    """The chain for features ``x`` and one column of labels for each category, NaN if unknown."""
    fold = np.arange(len(x)) % FOLDS
    models = []
    for column in labels.T.astype(float):
        known = ~np.isnan(column)
        models.append(logistic(x[known], column[known]))
        unseen = np.zeros(len(x))
        for k in range(FOLDS):
            seen = known & (fold != k)
            unseen[fold == k] = probability(x[fold == k], logistic(x[seen], column[seen]))
        x = np.hstack([x, unseen[:, None]])
    return Chain(words, models)


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Chain:
    """A chain fitted to labelled documents.

    ``labels`` has doc_id, toxic and quality; without the latter column, or with nulls in it, the
    first category just has fewer rows to learn from. At most ``training_rows`` labels are used,
    those whose doc_id hashes lowest, so they are spread over all documents; the same text counts
    once. Rows without a doc_id, a text or the toxic label are left out. Without both toxic and
    clean rows the chain has no models.
    """
    if "quality" not in labels.columns:
        labels = labels.withColumn("quality", F.lit(None).cast("int"))
    marks = F.array(*(F.expr(f"cast({condition} as int)") for condition in LABELS.values()))
    rated = labels.where("doc_id is not null and toxic is not null").select(F.col("doc_id").cast("long"), marks.alias("marks"))
    sample = rated.orderBy(F.xxhash64("doc_id"), "doc_id", "marks").limit(training_rows)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    # The sample's size is bounded by training_rows.
    rows = texts.join(F.broadcast(sample), "doc_id").select("doc_id", "marks", "text")

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2000):
            found: Counter = Counter()
            for marks, text in zip(batch.column(1).to_pylist(), utf8(batch.column(2))):
                words = word_set(text)
                for category, mark in zip(CATEGORIES, marks):
                    if mark is not None:
                        found.update((category, mark, word) for word in words)
            keys = list(found)
            columns = [pa.array([k[i] for k in keys], t) for i, t in enumerate((pa.string(), pa.int32(), pa.binary()))]
            yield pa.record_batch([*columns, pa.array([found[k] for k in keys], pa.int64())], ["category", "mark", "word", "n"])

    words = rows.mapInArrow(counted, "category string, mark int, word binary, n long")
    words = words.groupBy("category", "word").agg(F.sum(F.expr("if(mark = 1, n, 0)")).alias("marked"), F.sum("n").alias("n"))
    shares = sample.agg(*(F.avg(F.col("marks")[i]).alias(c) for i, c in enumerate(CATEGORIES))).first()
    telling: dict[bytes, None] = {}
    for category in reversed(CATEGORIES):
        expected = (shares[category] or 0.0) * F.col("n")
        surplus = F.try_divide(F.col("marked") - expected, F.sqrt(expected))
        chosen = words.where((F.col("category") == category) & (F.col("marked") >= LEAST_DOCUMENTS) & (surplus > LEAST_SURPLUS))
        telling |= dict.fromkeys(bytes(r.word) for r in chosen.orderBy(surplus.desc(), "word").limit(TELLING_WORDS).collect())
    chain = Chain(list(telling))

    def described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2000):
            texts = utf8(batch.column(2))
            places = [np.flatnonzero(row).tolist() for row in chain.features(map(word_set, texts))]
            columns = [batch.column(0), batch.column(1), pa.array(places, pa.list_(pa.int32())), pa.array([hash_of(t) for t in texts])]
            yield pa.record_batch(columns, ["doc_id", "marks", "places", "text_hash"])

    known = rows.mapInArrow(described, "doc_id long, marks array<int>, places array<int>, text_hash long").collect()
    known.sort(key=lambda r: (r.text_hash, r.doc_id, [-1 if m is None else m for m in r.marks]))
    known = [r for r, before in zip(known, [None, *known]) if before is None or r.text_hash != before.text_hash]
    y = np.array([r.marks for r in known], float).reshape(-1, len(CATEGORIES))
    if len(set(y[:, -1])) < 2:
        return Chain()
    x = np.zeros((len(known), len(chain.words)))
    for row, r in zip(x, known):
        row[r.places] = 1
    return fit_chain(chain.words, x, y)


def hash_of(text: bytes) -> int:
    from xxhash import xxh3_64_intdigest

    return xxh3_64_intdigest(text) - 2**63


def toxicity(text: str, chain: Chain) -> Column:
    """A struct column with the probability of each category; null texts count as empty."""

    @F.pandas_udf(", ".join(f"{c} double" for c in CATEGORIES))
    def score(texts: pd.Series) -> pd.DataFrame:
        sets = (word_set((t or "").encode()) for t in texts)
        return pd.DataFrame(chain.predict(chain.features(sets)), columns=list(CATEGORIES))

    return score(F.col(text).cast("string"))
