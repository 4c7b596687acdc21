"""Mixing sources to target weights with a low-discrepancy schedule.

Sources get targets in words: shares of the whole by weight, none above a number
of passes over the source.  Each source's documents, shuffled, lie end to end as
often as needed and are cut into blocks of equal length.  The mix is a sequence
of slots: multiples of the golden ratio, taken modulo 1, fall into the sources'
cumulative shares, so every stretch of the mix is close to the target weights.
A source's n-th slot takes its n-th block.

All steps are joins, aggregations and windows over bounded groups: running
totals are summed per bucket first, so a source with a third of all rows never
meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from meridian.llm.common import WORD_GAP, read_table, stored
from meridian.session import scratch_dir

GOLDEN = 0.6180339887498949
#: Blocks that the whole mix is cut into, unless a block would be under a word.
BLOCKS = 50_000
MAX_PASSES = 3
#: A bucket of a running total holds about this many rows.
BUCKET_ROWS = 5_000


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.size(F.array_remove(F.split(text, WORD_GAP), "")), F.lit(0)).cast("long")


def running_start(df: DataFrame, group: str, bucket: str, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the group that come
    before, by ``bucket`` and then ``order``.  No window is larger than a bucket
    or the number of buckets of a group."""
    sums = df.groupBy(group, bucket).agg(F.sum(value).alias("_sum"))
    before = W.partitionBy(group).orderBy(bucket).rowsBetween(W.unboundedPreceding, -1)
    offsets = sums.select(F.col(group).alias("_g"), F.col(bucket).alias("_b"),
                          F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    inside = W.partitionBy(group, bucket).orderBy(*order).rowsBetween(W.unboundedPreceding, -1)
    return (df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(offsets, F.col(group).eqNullSafe(F.col("_g")) & (F.col(bucket) == F.col("_b")))
            .withColumn(out, (F.col("_offset") + F.col("_inside")).cast("long")).drop("_inside", "_offset", "_g", "_b"))


def capped_targets(sources: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """Add ``target`` to (source_key, source_size, weight).

    The total of all sizes is shared by weight.  A source stops at ``max_passes``
    times its size and the excess is shared among the others, until none is
    above.  Sources fill up in order of size per weight, so running totals tell
    which ones are full.
    """
    fills = W.orderBy(F.col("source_size") / F.col("weight"), "source_key")
    all_rows = W.partitionBy()
    ranked = sources.withColumns({
        "_total": F.sum("source_size").over(all_rows).cast("double"),
        "_full": F.coalesce(F.sum("source_size").over(fills.rowsBetween(W.unboundedPreceding, -1)), F.lit(0)) * max_passes,
        "_weights": F.sum("weight").over(fills.rowsBetween(W.currentRow, W.unboundedFollowing)),
    })
    # Words per unit of weight if this source and all after it are not full.
    level = (F.col("_total") - F.col("_full")) / F.col("_weights")
    open_level = F.when(level * F.col("weight") <= max_passes * F.col("source_size"), level)
    return ranked.withColumn("_level", F.max(open_level).over(all_rows)).withColumn(
        "target", F.least(F.col("_level") * F.col("weight"), (max_passes * F.col("source_size")).cast("double"))
    ).drop("_total", "_full", "_weights", "_level")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_passes: int = MAX_PASSES,
                blocks: int = BLOCKS, doc_id: str = "doc_id", source: str = "source",
                text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Return (documents, spans).

    ``documents``: row, doc_id, size, source_size and target of every document;
    ``row`` tells repeated identifiers apart.  ``spans``: row, pass, slot and the
    words [from_word, to_word) of the document that the slot takes.  Reading the
    spans by slot gives the mix.

    Weights go to the sources by code point, a null source last, over and over.
    Documents without words are in no span.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "mixing")
    sized = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"),
                        word_count(F.col(text)).alias("size"), F.xxhash64(F.col(text)).alias("_text"))
    sized = stored(sized, f"{folder}/sizes")
    by_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    position = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last()))
    sources = by_source.withColumn("source_key", position.cast("long")).withColumn(
        "weight", F.element_at(F.array(*[F.lit(w) for w in weights]), ((F.col("source_key") - 1) % len(weights) + 1).cast("int")))
    targets = stored(capped_targets(sources, max_passes), f"{folder}/targets")

    # Shuffled documents of a source, end to end.
    keyed = sized.join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    mixed = keyed.withColumn("_order", F.xxhash64("doc_id", "_text", "size")).withColumn(
        "_bucket", F.pmod(F.col("_order"), F.greatest(F.lit(1), F.ceil(F.col("n") / BUCKET_ROWS))))
    laid = running_start(mixed, "source_key", "_bucket", ["_order", "doc_id"], "size", "start").withColumn(
        "row", F.monotonically_increasing_id())
    laid = stored(laid.select("row", "doc_id", "size", "source_key", "source_size", "target", "start"), f"{folder}/laid")

    total = targets.agg(F.sum("target")).first()[0] or 0.0
    length = max(1, int(total / blocks))
    wanted = targets.filter("round(target) > 0").select(
        "source_key", "source_size", F.round("target").cast("long").alias("words"),
        F.ceil(F.round("target") / length).cast("long").alias("blocks"))
    slots = schedule(spark, wanted)

    # A pass of a document covers the blocks that its words fall into.
    passes = laid.filter("size > 0").withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(max_passes - 1))))
    at = F.col("start") + F.col("pass") * F.col("source_size")
    spans = (passes.withColumn("_at", at).withColumn("_end", F.least(at + F.col("size"), F.round("target").cast("long")))
             .filter("_end > _at")
             .withColumn("block", F.explode(F.sequence(F.floor(F.col("_at") / length), F.floor((F.col("_end") - 1) / length))))
             .join(slots, ["source_key", "block"])
             .select("row", "pass", "slot",
                     (F.greatest("_at", F.col("block") * length) - F.col("_at")).alias("from_word"),
                     (F.least("_end", (F.col("block") + 1) * length) - F.col("_at")).alias("to_word")))
    return laid.select("row", "doc_id", "size", "source_size", "target"), spans


def schedule(spark: SparkSession, wanted: DataFrame) -> DataFrame:
    """(slot, source_key, block) for (source_key, blocks): which source's block
    each slot of the mix takes.

    Shares are the sources' numbers of blocks.  Four times as many points as
    blocks are enough for every share to be hit as often as it needs, since gaps
    between golden-ratio points are at most 2.62 over their number; what is over
    is left out.
    """
    n = wanted.agg(F.sum("blocks")).first()[0] or 0
    ordered = W.orderBy("source_key").rowsBetween(W.unboundedPreceding, W.currentRow)
    shares = wanted.withColumn("high", F.sum("blocks").over(ordered) / F.lit(max(n, 1))).withColumn(
        "low", F.col("high") - F.col("blocks") / F.lit(max(n, 1)))
    # Cells make the lookup an equality join: a share is in every cell that it touches.
    cells = max(1, n)
    touched = shares.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * cells), F.least(F.floor(F.col("high") * cells), F.lit(cells - 1)))))
    points = spark.range(4 * n).select(
        F.col("id").alias("slot"), (F.col("id") * F.lit(GOLDEN) % 1.0).alias("x")).withColumn(
        "cell", F.floor(F.col("x") * cells))
    hits = points.join(touched, "cell").filter("x >= low AND x < high").withColumn(
        "_bucket", F.floor(F.col("slot") / BUCKET_ROWS)).withColumn("_one", F.lit(1))
    return running_start(hits, "source_key", "_bucket", ["slot"], "_one", "block").filter("block < blocks").select(
        "slot", "source_key", "block")


def mix_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    documents, spans = mix_sources(read_table(spark, tables_dir, "documents"))
    taken = spans.groupBy("row").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    return documents.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text",
                    **options) -> DataFrame:
    """The mix as documents, in their own columns: a document comes once for
    every pass that takes at least half of its words."""
    tagged = stored(docs.withColumn("_row_tag", F.monotonically_increasing_id()),
                    f"{scratch_dir(docs.sparkSession, 'mixed-documents')}/tagged")
    documents, spans = mix_sources(tagged, doc_id="_row_tag", source=source, text=text, **options)
    taken = spans.groupBy("row", "pass").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("words"))
    whole = taken.join(documents, "row").filter("2 * words >= size").select(F.col("doc_id").alias("_row_tag"))
    return tagged.join(whole, "_row_tag").select(*[F.col(f"`{c}`") for c in docs.columns])
