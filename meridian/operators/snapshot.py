"""Stored graph snapshots: (vertex, links, rank) rows saved by a ranking run.

``clean_snapshot`` turns raw snapshot rows into one row per vertex — link
targets without a row of their own become dangling vertices — in a single
keyed aggregation.  The helpers after it derive the edge list, the starting
vector r0 (stored rank, or 1/N where it is missing) and the text layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators.rank import dense_ids


def _empty_links() -> Column:
    return F.array().cast("array<string>")


def clean_snapshot(raw: DataFrame) -> DataFrame:
    """One row per vertex: vertex, links (distinct, sorted by code point),
    out_degree, stored rank (NULL if none) and has_row.

    Link targets are reduced to distinct names by a hash aggregation first and
    only then meet the rows, so the many links are never sorted.  Repeated rows
    collapse.  NULL link lists count as empty and NULL names inside a list are
    skipped.
    """
    rows = (raw.select("vertex", F.lit(1).alias("has_row"),
                       F.filter(F.coalesce("links", _empty_links()), lambda x: x.isNotNull()).alias("links"), "rank")
            .groupBy("vertex").agg(F.max("has_row").alias("has_row"), F.max_by("links", "has_row").alias("links"),
                                   F.max_by("rank", "has_row").alias("rank")))
    targets = raw.select(F.explode("links").alias("vertex")).where(F.col("vertex").isNotNull()).distinct()
    grouped = rows.join(targets, "vertex", "full")
    links = F.sort_array(F.array_distinct(F.coalesce("links", _empty_links())))
    return grouped.select("vertex", links.alias("links"), F.size(links).cast("long").alias("out_degree"),
                          "rank", F.col("has_row").isNotNull().alias("has_row"))


def snapshot_flaws(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Problems found while loading: rows with NULL links or rank, and targets
    that have no row.  Columns: vertex, flaw."""
    nulls = raw.select("vertex", F.explode(F.array(
        F.when(F.col("links").isNull(), F.lit("null_links")),
        F.when(F.col("rank").isNull(), F.lit("null_rank")))).alias("flaw")).where(F.col("flaw").isNotNull())
    missing = clean.where(~F.col("has_row")).select("vertex", F.lit("target_without_row").alias("flaw"))
    return nulls.distinct().unionByName(missing)


def snapshot_edges(clean: DataFrame) -> DataFrame:
    return clean.select(F.col("vertex").alias("src"), F.explode("links").alias("dst"))


def starting_ranks(clean: DataFrame, n: int) -> DataFrame:
    """(vertex, out_degree, rank) with rank = stored rank, or 1/N where missing."""
    return clean.select("vertex", "out_degree", F.coalesce("rank", F.lit(1.0 / n)).alias("rank"))


def dangling_summary(clean: DataFrame) -> DataFrame:
    """One row: vertices, dangling, dangling_mass and total_mass of r0.

    r0 needs N, which is itself an aggregate; summing stored ranks and counting
    missing ones separately lets a single pass compute everything, with
    1/N applied in the final projection.
    """
    dangling = F.col("out_degree") == 0
    agg = clean.agg(
        F.count(F.lit(1)).alias("vertices"),
        F.count_if(dangling).alias("dangling"),
        F.sum(F.when(dangling, F.col("rank"))).alias("_dangling_stored"),
        F.count_if(dangling & F.col("rank").isNull()).alias("_dangling_missing"),
        F.sum("rank").alias("_stored"),
        F.count_if(F.col("rank").isNull()).alias("_missing"))
    inv_n = F.lit(1.0) / F.col("vertices")
    return agg.select(
        "vertices", "dangling",
        (F.coalesce("_dangling_stored", F.lit(0.0)) + F.col("_dangling_missing") * inv_n).alias("dangling_mass"),
        (F.coalesce("_stored", F.lit(0.0)) + F.col("_missing") * inv_n).alias("total_mass"))


def snapshot_contributions(clean: DataFrame, n: int) -> DataFrame:
    """(src, dst, contribution = r0(src) / out_degree(src)) per stored link.

    The share is computed per vertex and then exploded over its own links, so
    no join is needed: a vertex row already holds its links.
    """
    r0 = F.coalesce("rank", F.lit(1.0 / n))
    return (clean.where(F.col("out_degree") > 0)
            .select(F.col("vertex").alias("src"), F.explode("links").alias("dst"),
                    (r0 / F.col("out_degree")).alias("contribution")))


def snapshot_dictionary(clean: DataFrame, n: int) -> DataFrame:
    """(id, vertex, out_degree, rank=r0) with dense ids by name."""
    ids = dense_ids(clean.select("vertex"))
    return (ids.join(starting_ranks(clean, n), "vertex")
            .select("id", "vertex", "out_degree", "rank"))


# ---------------------------------------------------------------- text layout

# Characters escaped in names of the text layout, with their escapes; '%' goes
# first so escapes are never escaped twice.
NAME_ESCAPES = (("%", "%25"), ("\t", "%09"), ("\n", "%0A"), (",", "%2C"), (":", "%3A"))


def escape_name(c: Column) -> Column:
    for raw, esc in NAME_ESCAPES:
        c = F.replace(c, F.lit(raw), F.lit(esc))
    return c


def unescape_name(c: Column) -> Column:
    for raw, esc in reversed(NAME_ESCAPES):
        c = F.replace(c, F.lit(esc), F.lit(raw))
    return c


def snapshot_lines(clean: DataFrame) -> DataFrame:
    """(vertex, line) with line = name⇥link,link,…:rank; rank empty when NULL."""
    line = F.concat(escape_name(F.col("vertex")), F.lit("\t"),
                    F.array_join(F.transform("links", escape_name), ","), F.lit(":"),
                    F.coalesce(F.col("rank").cast("string"), F.lit("")))
    return clean.select("vertex", line.alias("line"))


def parse_snapshot_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Read ``name⇥links:rank`` lines back to (vertex, links, rank)."""
    tab = F.instr(F.col(column), "\t")
    name = F.substring_index(F.col(column), "\t", 1)
    rest = F.col(column).substr(tab + 1, F.length(column))
    links_text = F.substring_index(rest, ":", 1)
    rank_text = F.substring_index(rest, ":", -1)
    links = F.when(links_text == "", _empty_links()).otherwise(
        F.transform(F.split(links_text, ","), unescape_name))
    return lines.select(unescape_name(name).alias("vertex"), links.alias("links"),
                        F.when(rank_text == "", F.lit(None).cast("double"))
                        .otherwise(rank_text.cast("double")).alias("rank"))


def load_snapshot_text(spark: SparkSession, path: str) -> DataFrame:
    """(vertex, links, out_degree, rank) of a graph saved as text, links in order: the
    start of another ranking run."""
    return read_snapshot_text(spark, path).select(
        "vertex", F.sort_array("links").alias("links"), F.size("links").cast("long").alias("out_degree"), "rank")


def read_snapshot_text(spark: SparkSession, path: str) -> DataFrame:
    """(vertex, links, rank) from text files of ``name⇥links:rank`` lines.

    Only a line feed ends a line: names may hold carriage returns.
    """
    return parse_snapshot_lines(spark.read.option("lineSep", "\n").text(path))
