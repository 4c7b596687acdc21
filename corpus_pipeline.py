"""A training corpus from raw documents, in five stages.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame; each result
is written and read back before the next stage, so a stopped run loses one stage
at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm import line_dedup, mixing, near_dedup, pieces, toxicity
from meridian.llm.common import read_table, stored
from meridian.session import scratch_dir


#: Of a document that keeps less than this share of its bytes, only scraps are left.  Bytes, as
#: a character says more in scripts that need several for one.
LEAST_LEFT = 0.2


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score under the toxicity threshold."""
    return toxicity.without_toxic(docs, read_table(spark, tables_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has.

    A document that consists of such lines but for scraps goes as a whole: it is a copy,
    and the next stage could no longer tell from what is left.
    """
    cut = line_dedup.remove_similar_lines(docs.withColumn("_bytes", F.octet_length("text")))
    left = cut.filter((F.col("lines_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")
                      & (F.octet_length("text") >= LEAST_LEFT * F.col("_bytes")))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its 5-word shingles."""
    return near_dedup.without_similar(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out until sources reach their target weights."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece numbers of every document."""
    return pieces.encode_texts(docs, pieces.read_model())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_copies),
    ("mixing", mix),
    ("pieces", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    folder = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, tables_dir), f"{folder}/stage-{number}")
    return docs
