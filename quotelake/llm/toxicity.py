"""Toxicity by cumulative-link ordinal regression on sparse text features.

Severity has ordered grades.  One weight vector over the features of a text is
shared by all thresholds: P(grade <= k) = sigmoid(threshold_k - weights . features).
Features are whole words and the short strings inside them, which inflected and
compound words share.  Weights are never negative, so no amount of harmless text
hides an insult, and an L1 penalty keeps only features that matter, so that a long
harmless text does not add up to a toxic one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.hashing import ALPHANUMERIC, FOLDED, PrefixHash, flat_texts, mix, word_spans
from quotelake.llm.storage import read_corpus, stored

#: Labelled documents that the model is fitted on, at most.
SAMPLE = 12_000
BITS = 22
#: Bytes of the strings inside words that count as features.
INNER = (3, 4, 5)
#: A telling feature is in so many different graded texts at least.
LEAST_DOCS = 4
#: Standard deviations by which a feature must be more frequent in graded texts.
LEAST_DEVIATIONS = 4
PENALTY = 2e-5
STEPS = 1000


def _features(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each document, only ``wanted`` ones if given, and where each document's begin."""
    starts, ends, words = word_spans(data, offsets, ALPHANUMERIC)
    hashed = PrefixHash(data, FOLDED)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(words))
    at, word = np.flatnonzero(ALPHANUMERIC[data]), np.repeat(np.arange(len(starts)), ends - starts)
    found = []
    for n in (0, *INNER):
        if n:
            inside = at + n <= ends[word]
            at, word = at[inside], word[inside]
        # A short word differs from the same string inside a longer one.
        hashes = hashed(at, at + n) + np.uint64(n) if n else hashed(starts, ends)
        which = (mix(hashes) >> np.uint64(64 - BITS)).astype(np.int64)
        both = ((doc[word] if n else doc) << BITS) | which
        found.append(both if wanted is None else both[wanted[which]])
    both = np.unique(np.concatenate(found))
    return both & ((1 << BITS) - 1), np.searchsorted(both >> BITS, np.arange(len(offsets)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class OrdinalModel:
    """Feature weights and thresholds; ``weights`` has 2^BITS entries, whatever the corpus."""

    weights: np.ndarray
    thresholds: np.ndarray

    def severity(self, sums: np.ndarray) -> np.ndarray:
        """Expected grade: the sum of P(grade > k) over the thresholds."""
        return _sigmoid(sums[:, None] - self.thresholds).sum(axis=1)


def fit(features: np.ndarray, places: np.ndarray, grades: np.ndarray, steps: int = STEPS, penalty: float = PENALTY) -> OrdinalModel:
    """Fit by accelerated proximal gradient steps on the mean log likelihood."""
    n, top = len(grades), int(grades.max(initial=0))
    doc = np.repeat(np.arange(n), np.diff(places))
    used, local = np.unique(features, return_inverse=True)
    above = np.array([np.clip((grades > k).mean(), 1 / (n + 1), n / (n + 1)) for k in range(top)])
    thresholds = -np.log(above / (1 - above))
    w = z = np.zeros(len(used))
    # The largest step that is safe, from the largest eigenvalue of the features' products.
    size, v = 1.0, np.ones(len(used))
    for _ in range(20):
        v = np.bincount(local, np.bincount(doc, v[local], n)[doc], len(used)) / max(n, 1)
        size = max(float(np.sqrt(v @ v)), 1e-9)
        v /= size
    rate, t = 2 / size, 1.0
    for _ in range(steps):
        sums = np.bincount(doc, z[local], n)
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        below = _sigmoid(bounds[grades + 1] - sums), _sigmoid(bounds[grades] - sums)
        # The derivative of log(P(<= grade) - P(<= grade - 1)) by the sum of weights.
        slope = below[0] + below[1] - 1
        step = np.bincount(local, slope[doc], len(used)) / n
        moved = z + rate * step
        new = np.maximum(moved - rate * penalty, 0)
        t, last = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        z, w = new + (last - 1) / t * (new - w), new
        # Thresholds: match the expected number of documents above each.
        for k in range(top):
            thresholds[k] += 0.5 * np.clip((_sigmoid(sums - thresholds[k]).mean() - (grades > k).mean()) / max(1e-3, above[k]), -1, 1)
        thresholds = np.maximum.accumulate(thresholds)
    weights = np.zeros(1 << BITS, np.float32)
    weights[used] = w
    return OrdinalModel(weights, thresholds)


def graded_sample(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Telling features and grades of at most ``most`` labelled documents, chosen by a hash of doc_id.

    Copies of a text count once, as toxic if one of them is.  Labels say toxic or
    not.  A toxic text is severe (grade 2) if it has more different telling
    features than the median of those that have any, else mild (1).
    """
    known = labels.filter("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in flat_texts(batch.column(1)):
                features, places = _features(data, offsets)
                # Copies have the same features and so the same sum of hashes.
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(features.astype(np.uint64) + np.uint64(1)))])[places]
                yield pa.record_batch([batch.column(0)[first:end], np.diff(sums).view(np.int64), pa.ListArray.from_arrays(places.astype(np.int32), features.astype(np.int32))], ["toxic", "content", "features"])

    rows = docs.join(known, "doc_id").select(F.col("toxic").cast("int"), F.col("text").cast("string")).mapInArrow(read, "toxic int, content long, features array<int>")
    texts = stored(rows.groupBy("content").agg(F.max("toxic").alias("toxic"), F.first("features").alias("features")), "graded-texts")
    graded = texts.select("content", "toxic").toArrow()
    contents, toxic = graded["content"].to_numpy(), graded["toxic"].to_numpy() > 0
    rate = float(toxic.mean()) if len(toxic) else 0.0
    # A telling feature is far more frequent in toxic texts than chance would have it.
    held = texts.select("content", "toxic", F.explode("features").alias("feature"))
    counts = held.groupBy("feature").agg(F.count("*").alias("texts"), F.sum("toxic").alias("bad")).filter(F.col("bad") >= LEAST_DOCS)
    spread = F.sqrt(F.col("texts") * rate * (1 - rate))
    telling = counts.filter((F.col("bad") > F.col("texts") / 2) & (F.col("bad") - F.col("texts") * rate > LEAST_DEVIATIONS * spread))
    # At most 2^BITS numbers, whatever the corpus, and far fewer in practice.
    found = held.join(F.broadcast(telling.select("feature")), "feature").select("content", "feature").toArrow()
    order = np.argsort(contents)
    contents, toxic = contents[order], toxic[order]
    doc, features = np.searchsorted(contents, found["content"].to_numpy()), found["feature"].to_numpy().astype(np.int64)
    order = np.lexsort((features, doc))
    doc, features = doc[order], features[order]
    many = np.bincount(doc, minlength=len(toxic))
    severe = many > np.median(many[toxic & (many > 0)]) if many.any() else np.zeros(len(toxic), bool)
    return features, np.searchsorted(doc, np.arange(len(toxic) + 1)), np.where(toxic, 1 + severe, 0)


def _judged(model: OrdinalModel, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """first row, end row, severity and verdict of chunks of a text column."""
    weighted = model.weights > 0
    for first, end, data, offsets in flat_texts(texts):
        features, places = _features(data, offsets, weighted)
        sums = np.diff(np.concatenate([[0], np.cumsum(model.weights[features], dtype=float)])[places])
        some = np.diff(word_spans(data, offsets, ALPHANUMERIC)[2]) > 0
        toxic = some & (sums > model.thresholds[0]) if len(model.thresholds) else np.zeros(len(sums), bool)
        yield first, end, np.where(some, model.severity(sums), 0.0), toxic


def score_toxicity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """doc_id, severity (expected grade) and toxic (more likely than not above grade 0).

    NULL and empty texts have severity 0 and aren't toxic.  Every row gets a row,
    repeated ones too; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, severity, toxic in _judged(shared.value, batch.column(1)):
                yield pa.record_batch([batch.column(0)[first:end], severity, pa.array(toxic)], ["doc_id", "severity", "toxic"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, severity double, toxic boolean")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the toxic ones, all columns kept; the model is fitted on ``labels``.

    Each row is judged by its own text, whatever its doc_id, NULL included.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit(*graded_sample(docs, labels)))
    at = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, _, toxic in _judged(shared.value, batch.column(at)):
                yield batch.slice(first, end - first).filter(pa.array(~toxic))

    return docs.mapInArrow(clean, docs.schema)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity of every document by a model fitted on the labelled ones."""
    docs = read_corpus(spark, tables_dir, "documents")
    return score_toxicity(docs, fit(*graded_sample(docs, read_corpus(spark, tables_dir, "labels"))))
