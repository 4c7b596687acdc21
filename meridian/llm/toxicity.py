"""Toxicity scores learned from positive and unlabelled documents.

Only confirmed toxic documents carry a label in training; everything else counts
as unlabelled and holds toxic documents at the rate of the class prior.  A
linear classifier over the words and word beginnings of a text minimises the non-negative
positive-unlabelled risk: the unlabelled documents' risk of being negative, less
the part that toxic ones among them cause, is kept from falling below zero, so
the classifier cannot fit the noise of the toxic examples.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.common import blocks, hash_words, held_out, mix, read_table, words

#: Bounds of the training sample; each half is chosen by a hash of doc_id.
MAX_POSITIVE = 3_000
MAX_UNLABELLED = 9_000
#: Longer texts are not drawn for training.
MAX_FIT_CHARS = 50_000
#: Lengths of the word beginnings that count as features beside whole words.
BEGINNINGS = (4, 5)
#: A feature is used if toxic documents hold it this many times as often as
#: others, and the difference is this many standard errors.
MIN_LIFT, MIN_ERRORS = 2.0, 5.0
THRESHOLD = 0.7


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Offsets and codes of the texts' words, and for each code the hashes of the
    word and of its beginnings, a column each."""
    offsets, codes, distinct = words(texts)
    hashes = [hash_words(distinct)]
    for n in BEGINNINGS:
        hashes.append(mix(hash_words(pc.utf8_slice_codeunits(distinct, 0, n)) + np.uint64(n)))
    return offsets, codes, np.stack(hashes, axis=1)


def _present(texts: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, column) pairs: the distinct known features of each text."""
    offsets, codes, hashes = _features(texts)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    column = np.where(known[at] == hashes, at, -1)
    used = np.flatnonzero((column >= 0).any(axis=1)[codes])
    rows = np.repeat(np.searchsorted(offsets, used, side="right") - 1, column.shape[1])
    found = column[codes[used]].reshape(-1)
    pairs = np.unique((rows * len(known) + found)[found >= 0])
    return pairs // len(known), pairs % len(known)


def _feature_sets(batches):
    for part in blocks(batches):
        offsets, codes, hashes = _features(part.column(1))
        hashes = hashes.view(np.int64)
        sets = [np.unique(hashes[codes[a:b]]) for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))], ["positive", "features"])


def fit_weights(positive: np.ndarray, rows: np.ndarray, columns: np.ndarray, width: int, prior: float,
                steps: int = 400, rate: float = 0.03, decay: float = 2e-5) -> np.ndarray:
    """Weights and bias (last) that minimise the non-negative risk by Adam.

    ``positive`` marks the confirmed documents; (rows, columns) are their words.
    """
    n = len(positive)
    w = np.zeros(width + 1)
    w[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(w), np.zeros_like(w)
    share_p, share_u = positive / max(positive.sum(), 1), ~positive / max((~positive).sum(), 1)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(rows, w[columns], n) + w[-1], -30, 30)))
        as_negative = -np.log1p(-np.minimum(p, 1 - 1e-12))
        rest = share_u @ as_negative - prior * (share_p @ as_negative)
        # d/dz of log loss: p - 1 as a positive, p as a negative.
        pull = (share_u - prior * share_p) * p
        slope = prior * share_p * (p - 1) + pull if rest >= 0 else -pull
        g = np.r_[np.bincount(columns, slope[rows], width) + decay * w[:-1], slope.sum()]
        first = 0.9 * first + 0.1 * g
        second = 0.999 * second + 0.001 * g * g
        w -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return w


def train_toxicity(docs: DataFrame, labels: DataFrame, prior: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Learn (feature hashes, weights with the bias last) from the documents that are
    not held out.

    A document is confirmed toxic if any of its labels says so.  ``prior``
    defaults to the share of toxic documents among the labelled ones.  Without a
    confirmed document the result scores everything 0.
    """
    marks = labels.filter(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    if prior is None:
        prior = marks.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0] or 0.0
    usable = docs.select("doc_id", "text").filter(~held_out(F.col("doc_id"))).filter(
        F.length("text").between(1, MAX_FIT_CHARS))
    toxic = marks.filter("toxic = 1").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_POSITIVE)
    others = docs.select("doc_id").filter(~held_out(F.col("doc_id"))).orderBy(
        F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(MAX_UNLABELLED)
    chosen = toxic.withColumn("positive", F.lit(True)).unionByName(others.withColumn("positive", F.lit(False)))
    # At most MAX_POSITIVE + MAX_UNLABELLED identifiers are sent to the tasks.
    sample = usable.join(F.broadcast(chosen), "doc_id").select("positive", "text").mapInArrow(
        _feature_sets, "positive boolean, features array<long>").persist()
    try:
        p, u = sample.agg(F.count_if("positive"), F.count_if(~F.col("positive"))).first()
        if not p or not 0 < prior < 1:
            return np.zeros(1, np.uint64), np.array([0.0, -np.inf])
        known = telling_features(sample, p, max(u, 1))
        if not len(known):
            return np.zeros(1, np.uint64), np.array([0.0, np.log(prior / (1 - prior))])

        def columns_of(batches):
            for batch in batches:
                lists = batch.column(1)
                hashes = lists.flatten().to_numpy().view(np.uint64)
                row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(lists).to_numpy())
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                found = known[at] == hashes
                ends = np.cumsum(np.bincount(row[found], minlength=batch.num_rows))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(
                    pa.array(np.r_[0, ends], pa.int32()), pa.array(at[found], pa.int32()))], ["positive", "columns"])
        held = sample.mapInArrow(columns_of, "positive boolean, columns array<int>").toArrow()
    finally:
        sample.unpersist()
    positive = held["positive"].to_numpy()
    rows = np.repeat(np.arange(len(positive)), pc.list_value_length(held["columns"]).to_numpy())
    columns = pc.list_flatten(held["columns"]).to_numpy()
    return known, fit_weights(positive, rows, columns, len(known), prior)


def telling_features(sample: DataFrame, positive: int, others: int) -> np.ndarray:
    """Sorted hashes of the features that toxic documents hold clearly more often.

    ``positive`` and ``others`` are the numbers of documents of either kind.
    """
    p, u = F.col("p") / positive, F.col("u") / others
    share = (F.col("p") + F.col("u")) / (positive + others)
    error = F.sqrt(share * (1 - share) * (1 / positive + 1 / others) + 1e-12)
    counts = sample.select("positive", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.count_if("positive").alias("p"), F.count_if(~F.col("positive")).alias("u"))
    used = counts.filter((p > MIN_LIFT * u) & (p - u > MIN_ERRORS * error)).select("feature").toArrow()
    return np.sort(used["feature"].to_numpy().view(np.uint64))


def _scores(texts: pa.Array, known: np.ndarray, weights: np.ndarray) -> np.ndarray:
    rows, columns = _present(texts, known)
    return 1 / (1 + np.exp(-np.clip(np.bincount(rows, weights[columns], len(texts)) + weights[-1], -700, 700)))


def score_toxicity(docs: DataFrame, known: np.ndarray, weights: np.ndarray) -> DataFrame:
    """(doc_id, score) for every document; null and empty texts get the score of a
    text without known words."""
    def score(batches):
        for part in blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(_scores(part.column(1), known, weights))], ["doc_id", "score"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def toxicity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs, *model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more."""
    known, weights = train_toxicity(docs, labels)

    def keep(batches):
        for part in blocks(batches):
            yield part.filter(pa.array(_scores(part.column("text"), known, weights) < threshold))
    return docs.mapInArrow(keep, docs.schema)
