"""Near-duplicate lines by joining deletion neighbourhoods.

Two lines count as the same if at most one word is added, left out or replaced.
Such lines give an equal rest when the right word is deleted, so each line is
turned into the hashes of all its one-word deletions and equal hashes meet in a
shuffle.  Lines whose rests agree for the same deleted position differ in that
word only, and a line that equals another's rest lacks just that word: the place
of the deletion, which travels with the hash, settles the edit distance.  The
earliest line, by doc_id and then line number, is kept.

Only lines that can have a partner are expanded: with one edit, either the first
or the last part of a line stays as it is, so lines that share neither with any
other are left out beforehand.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from meridian.llm.common import blocks, hash_words, mix, read_table, stored, words
from meridian.session import scratch_dir

#: Shorter lines are never removed: they repeat by chance.
MIN_WORDS = 5
#: Bits of the table that marks lines worth expanding; others share a bit by chance and only cost time.
MARK_BITS = 1 << 25

#: Stands for the deleted position of a line that is known to have an earlier one like it.
BEATEN = -2

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


class _Lines:
    """The lines of a block of texts with hashes of any part of their words."""

    def __init__(self, texts: pa.Array):
        split = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), "\n")
        counts = np.diff(split.offsets.to_numpy())
        lines = split.flatten()
        self.owner = np.repeat(np.arange(len(texts)), counts)
        self.number = np.arange(len(self.owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        offsets, codes, distinct = words(lines)
        self.start, self.end = offsets[:-1], offsets[1:]
        self.length = self.end - self.start
        n = len(codes) + 2
        self._undo = _powers(_INVERSE, n)
        self._sums = np.r_[np.uint64(0), np.cumsum(hash_words(distinct)[codes] * _powers(_BASE, n)[:n - 2])]

    def part(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Hash of the words from a to b, wherever they stand."""
        return (self._sums[b] - self._sums[a]) * self._undo[a]

    def whole(self) -> np.ndarray:
        return mix(self.part(self.start, self.end) + self.length.astype(np.uint64))

    def deletions(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(line, deleted position, hash of the rest) for every word of the chosen lines."""
        line = np.repeat(chosen, self.length[chosen])
        sizes = self.length[chosen]
        place = np.arange(len(line)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        at, start, end = self.start[line] + place, self.start[line], self.end[line]
        rest = self.part(start, at) + (self._sums[end] - self._sums[at + 1]) * self._undo[start + 1]
        return line, place, mix(rest + (end - start - 1).astype(np.uint64))


def _shared_parts(length: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(lines, words) of the parts at either end that lines one edit apart share.

    Under half of the words, in steps, so that lines whose lengths differ by one
    use the same number; at a step both numbers are used.
    """
    size = lambda n: np.where(n < 10, 2, 4 * (n // 10))
    every = np.arange(len(length))
    other = np.flatnonzero(size(length + 1) != size(length))
    lower = np.flatnonzero(size(length - 1) != size(length))
    return [(every, size(length)), (other, size(length[other] + 1)), (lower, size(length[lower] - 1))]


def _first_mark(line: np.ndarray, doc: np.ndarray, number: np.ndarray) -> np.ndarray:
    """A positive number for a line at one place in the corpus."""
    return (mix(line + doc.astype(np.uint64) * _BASE + number.astype(np.uint64)) >> np.uint64(1)).astype(np.int64)


def _mark_table(marks: DataFrame) -> np.ndarray:
    """A table of ``MARK_BITS`` bits in which the values of ``mark`` are set."""
    found = marks.select((F.col("mark") + 1).alias("mark")).groupBy(F.expr("bitmap_bucket_number(mark)").alias("bucket")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(mark))").alias("bits")).collect()
    table = np.zeros(MARK_BITS // 8 + 4096, np.uint8)
    for bucket, bits in found:
        table[(bucket - 1) * 4096:(bucket - 1) * 4096 + len(bits)] = np.frombuffer(bits, np.uint8)
    return table


def _is_set(table: np.ndarray, mark: np.ndarray) -> np.ndarray:
    return (table[mark >> 3] >> (mark & 7) & 1).astype(bool)


def _earliest(line: np.ndarray, gap: np.ndarray, rest: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, ...]:
    """The first row of each rest and gap, and one row with the gap ``BEATEN`` for
    every line that has a different line before it there.

    Only the earliest line can decide about others, so a rest that very many lines
    share reaches the shuffle with a few rows from each block.
    """
    _, at, group = np.unique(mix(rest + gap.astype(np.uint64) * _BASE), return_index=True, return_inverse=True)
    lost = np.unique(line[whole[line] != whole[line[at[group]]]])
    return np.r_[line[at], lost], np.r_[gap[at], np.full(len(lost), BEATEN)], np.r_[rest[at], whole[lost]]


def _long(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64) if x.dtype == np.uint64 else x.astype(np.int64))


def _list_lines(batches):
    for block in blocks(batches):
        lines = _Lines(block.column(2))
        used = np.flatnonzero(lines.length >= MIN_WORDS)
        whole = lines.whole()[used]
        start, end, length = lines.start[used], lines.end[used], lines.length[used]
        owners, keys = [], []
        for side in (0, 1):
            for which, size in _shared_parts(length):
                a = start[which] if side == 0 else end[which] - size
                owners.append(which)
                keys.append(mix(lines.part(a, a + size) + np.uint64(side) + size.astype(np.uint64) * np.uint64(2)))
        owner, key = np.concatenate(owners), np.concatenate(keys)
        order = np.argsort(owner, kind="stable")
        sizes = np.bincount(owner, minlength=len(used))
        parts = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), _long(key[order]))
        doc = block.column(0).take(pa.array(lines.owner[used]))
        text = block.column(1).take(pa.array(lines.owner[used]))
        numbers = lines.number[used]
        mark = _first_mark(whole, doc.to_numpy(), numbers)
        yield pa.RecordBatch.from_arrays([doc, text, _long(numbers), _long(whole), _long(mark), parts],
                                         ["doc", "text_key", "number", "line", "mark", "parts"])


def similar_lines(docs: DataFrame) -> DataFrame:
    """(doc, text_key, number) of every line to remove.  ``docs`` has doc, text_key and text."""
    spark = docs.sparkSession
    folder = scratch_dir(spark, "line-dedup")
    lines = stored(docs.select("doc", "text_key", "text").mapInArrow(
        _list_lines, "doc long, text_key long, number long, line long, mark long, parts array<long>"), f"{folder}/lines")
    place = F.struct("doc", "number", "text_key")
    first = stored(lines.groupBy("line").agg(F.min(F.struct("doc", "number", "text_key", "mark", "parts")).alias("f"))
                   .select("line", "f.*"), f"{folder}/first")

    # Distinct lines that share their beginning or end with another one.
    bits = MARK_BITS
    parts = first.select((F.col("mark") % bits).alias("mark"), F.explode(F.array_distinct("parts")).alias("part"))
    common = parts.groupBy("part").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = parts.join(common, "part", "left_semi")
    sent = spark.sparkContext.broadcast(_mark_table(shared))

    def expand(batches):
        marks = sent.value
        for block in blocks(batches):
            found = _Lines(block.column(2))
            whole, doc = found.whole(), block.column(0).to_numpy()[found.owner]
            mark = _first_mark(whole, doc, found.number) % bits
            chosen = np.flatnonzero((found.length >= MIN_WORDS) & _is_set(marks, mark))
            chosen = chosen[np.lexsort((whole[chosen], found.number[chosen], doc[chosen]))]
            line, gap, rest = found.deletions(chosen)
            line, gap, rest = np.r_[line, chosen], np.r_[gap, np.full(len(chosen), -1)], np.r_[rest, whole[chosen]]
            line, gap, rest = _earliest(line, gap, rest, whole)
            for a in range(0, len(line), 500_000):
                at = line[a:a + 500_000]
                yield pa.RecordBatch.from_arrays(
                    [_long(rest[a:a + 500_000]), pa.array(gap[a:a + 500_000].astype(np.int32)), _long(doc[at]),
                     pa.array(found.number[at].astype(np.int32)), _long(whole[at])], ["rest", "gap", "doc", "number", "line"])

    near = docs.select("doc", "text_key", "text").mapInArrow(
        expand, "rest long, gap int, doc long, number int, line long")
    # Copies of one line have the same rests, so the line decides between different lines at equal places only.
    at = F.struct("doc", "number", "line")
    same_gap, same_rest = W.partitionBy("rest", "gap"), W.partitionBy("rest")
    later = near.withColumn("replaced", F.min(at).over(same_gap)).withColumns({
        "without": F.min(F.when(F.col("gap") == -1, at)).over(same_rest),
        "longer": F.min(F.when(F.col("gap") >= 0, at)).over(same_rest)})
    beaten = later.filter((F.col("gap") == BEATEN) | (F.col("replaced") < at) | F.when(F.col("gap") < 0, F.col("longer") < at).otherwise(F.col("without") < at))
    # A later copy that shares a bit by chance loses to the first one; that says nothing about the first one.
    gone = beaten.select("line", "doc", "number").distinct()
    keepers = first.join(gone, ["line", "doc", "number"], "left_anti").select("line", place.alias("keeper"))
    return lines.join(keepers, "line", "left").filter(
        F.col("keeper").isNull() | (F.col("keeper") != place)).select("doc", "text_key", "number")


def remove_similar_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, plus lines_removed (long).

    All other lines stay as they are, lines of under five words always.  Words are compared without regard to the
    case of A-Z and to white space.  Null texts stay null.  Repeated rows, equal
    in doc_id and text, are treated alike.  An empty table gives an empty result.
    """
    keyed = docs.withColumns({"_doc": F.coalesce(F.col(doc_id).cast("long"), F.lit(-1)),
                              "_text_key": F.xxhash64(F.col(text))})
    removed = similar_lines(keyed.select(F.col("_doc").alias("doc"), F.col("_text_key").alias("text_key"),
                                         F.col(text).alias("text")))
    mark = F.pmod(F.xxhash64("_doc", "_text_key"), F.lit(MARK_BITS))
    by_document = stored(removed.distinct().groupBy(F.col("doc").alias("_gone_doc"), F.col("text_key").alias("_gone_key")).agg(
        F.collect_list(F.col("number").cast("int")).alias("_gone")),
        f"{scratch_dir(docs.sparkSession, 'line-dedup')}/gone")
    # Only documents that may lose lines take part in the join; the others stay where they are.
    sent = docs.sparkSession.sparkContext.broadcast(
        _mark_table(by_document.toDF("_doc", "_text_key", "_gone").select(mark.alias("mark"))))

    @F.pandas_udf("boolean")
    def touched(marks: pd.Series) -> pd.Series:
        return pd.Series(_is_set(sent.value, marks.to_numpy()))
    may_lose = F.coalesce(F.col("_text_key").isNotNull() & touched(mark), F.lit(False))
    joined = keyed.filter(may_lose).join(
        by_document, (F.col("_doc") == F.col("_gone_doc")) & (F.col("_text_key") == F.col("_gone_key")), "left").unionByName(
        keyed.filter(~may_lose), allowMissingColumns=True)
    left = F.transform(F.array(F.split(F.col(text), "\n")), lambda lines: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone")), lambda k: F.get(lines, k)))[0]
    return (joined.withColumn(text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(F.array_join(left, "\n")))
            .withColumn("lines_removed", F.coalesce(F.size("_gone"), F.lit(0)).cast("long"))
            .select(*[F.col(f"`{c}`") for c in docs.columns if c != "lines_removed"], "lines_removed"))


def line_dedup_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without lines that an earlier document or line has."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_similar_lines(docs).select("doc_id", "lines_removed", "text")
