"""Helpers shared by the corpus operators: tables, stored steps and words."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word: a run of anything but ASCII white space.
WORD_GAP = r"[\x20\x09-\x0D]+"
#: Texts handled together inside a task hold about this many bytes.
BLOCK_BYTES = 2_000_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back: later steps start
    from files that survive a lost executor instead of recomputing."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id) -> F.Column:
    """True for the third of documents that models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def blocks(batches, size_column: str = "text", parts: int = 1):
    """Cut Arrow batches into slices whose text column holds about ``BLOCK_BYTES``,
    or one of ``parts`` of that, so that very long texts do not pile up in one array."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(size_column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(lengths) * parts // BLOCK_BYTES
        starts = np.flatnonzero(np.r_[True, piece[1:] != piece[:-1]])
        for a, b in zip(starts, np.r_[starts[1:], batch.num_rows]):
            yield batch.slice(a, b - a)


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Offsets, codes and the words that the codes stand for, with A-Z lower-cased.

    Text ``i`` holds the words ``codes[offsets[i]:offsets[i + 1]]``.  Words that
    differ in case only have codes of their own.  Null and blank texts hold none.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    offsets = lists.offsets.to_numpy().astype(np.int64)
    coded = lists.values.slice(offsets[0], offsets[-1] - offsets[0]).dictionary_encode()
    codes = coded.indices.to_numpy()
    offsets = offsets - offsets[0]
    blank = pc.index(coded.dictionary, pa.scalar("", coded.dictionary.type)).as_py()
    if blank >= 0:  # white space at either end of a text leaves an empty word
        real = codes != blank
        offsets, codes = np.r_[0, np.cumsum(real)][offsets], codes[real]
    return offsets, codes, pc.ascii_lower(coded.dictionary)


def hash_words(distinct: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    if not len(distinct):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
