"""Exact duplicates by merging sorted runs of digests in a tree.

Every task turns its documents into one run: distinct digests in order, each
with its number of copies and the document that stays.  Runs then meet in
rounds.  In a round, ``FAN_IN`` neighbouring runs are cut into the same slices of
the digest space, and each slice is merged by one task.  A digest costs at most
one row per run however many copies it has, and no task ever holds a whole run.
When one run is left, every digest has its final count and document.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.common import read_table, stored
from meridian.session import scratch_dir, shuffle_partitions

FAN_IN = 16

_DIGESTS = "doc_id long, row long, digest binary"
_RUNS = "run long, digest binary, keep_id long, keep_row long, copies long"


def text_digests(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, row, digest) of every row: SHA-256 of the text in UTF-8 after
    lower-casing A-Z; a null text counts as empty.  ``row`` tells repeated
    identifiers apart."""
    def digest(batches):
        for batch in batches:
            found = [hashlib.sha256((t.as_py() or b"").lower()).digest() for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.binary())],
                                             ["doc_id", "row", "digest"])
    return docs.select(F.col(doc_id).cast("long"), F.monotonically_increasing_id(),
                       F.col(text).cast("binary").alias("text")).mapInArrow(digest, _DIGESTS)


def _merge_equal(batches):
    """Merge neighbouring rows of one run and digest in sorted batches: the last
    one, which has the largest identifier, stays and the copies add up."""
    left = None  # the last stretch may go on in the next batch
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch] if left is None else [left, batch]).combine_chunks().to_batches()[0]
        run = rows.column(0).to_numpy()
        digest = np.array(rows.column(1).to_pylist(), dtype="S64")
        last = np.flatnonzero(np.r_[(run[1:] != run[:-1]) | (digest[1:] != digest[:-1]), True])
        copies = np.add.reduceat(rows.column(4).to_numpy(), np.r_[0, last[:-1] + 1])
        kept = rows.take(pa.array(last))
        merged = pa.RecordBatch.from_arrays([*kept.columns[:4], pa.array(copies)], schema=rows.schema)
        left = merged.slice(merged.num_rows - 1)
        yield merged.slice(0, merged.num_rows - 1)
    if left is not None:
        yield left


def merge_runs(runs: DataFrame, fan_in: int, partitions: int) -> DataFrame:
    """One round: each group of ``fan_in`` runs becomes one sorted run, merged
    slice by slice."""
    moved = runs.withColumn("run", F.floor(F.col("run") / fan_in))
    return (moved.repartition(partitions, "run", F.substring(F.col("digest"), 1, 4))
            .sortWithinPartitions("run", "digest", "keep_id", "keep_row").mapInArrow(_merge_equal, _RUNS))


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", fan_in: int = FAN_IN) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest identifier stays, and of repeated
    rows with that identifier exactly one.  A null identifier loses to any other.
    An empty table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "exact-dedup")
    digests = stored(text_digests(docs, doc_id, text).withColumn("digest", F.hex("digest")), f"{folder}/digests")
    runs = stored(
        digests.select(F.spark_partition_id().cast("long").alias("run"), F.col("digest").cast("binary").alias("digest"),
                       F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"), F.lit(1).cast("long").alias("copies"))
        .sortWithinPartitions("run", "digest", "keep_id", "keep_row").mapInArrow(_merge_equal, _RUNS), f"{folder}/runs")
    left = (runs.agg(F.max("run")).first()[0] or 0) + 1
    while True:
        runs = merge_runs(runs, fan_in, shuffle_partitions(spark))
        left = -(-left // fan_in)
        if left == 1:
            break
    groups = runs.select(F.col("digest").cast("string").alias("digest"), "keep_id", "keep_row", "copies")
    return digests.join(groups, "digest").select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"), (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower("digest").alias("text_sha256"))


def exact_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents stay when exact copies go."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
