"""How the pages of a link graph hang together: clicks from a start page, and
weakly connected components.

Both are rounds of joins over tables that each round writes, so lineage stays short
and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.session import scratch_dir, shuffle_partitions

#: The first clicks reach most pages, one click a round; what lies further out comes in
#: long thin chains, which later rounds follow for several clicks at once.
NEAR_CLICKS = 6
FAR_STEP = 8


def most_linked(vertices: DataFrame) -> str | None:
    """The vertex with the most in-links, the first by name of several."""
    first = vertices.orderBy(F.desc("in_degree"), "vertex").select("vertex").first()
    return first["vertex"] if first else None


def click_depth(edges: DataFrame, vertices: DataFrame, start: str, work_dir: str | None = None) -> DataFrame:
    """(vertex, clicks): the fewest links that lead from ``start`` to each vertex, NULL
    where no path leads.

    A round joins the pages found last with the links, which stay where they are, and
    drops what was found before.
    """
    spark = edges.sparkSession
    folder = f"{work_dir or scratch_dir(spark, 'click-depth')}/found"
    links = edges.select("src", "dst").repartition(shuffle_partitions(spark), "src").persist(StorageLevel.MEMORY_AND_DISK)
    schema = "vertex string, clicks int, round int"
    (vertices.where(F.col("vertex") == start).select("vertex", F.lit(0).alias("clicks"))
     .write.parquet(f"{folder}/round=0"))
    number, depth = 0, 0
    try:
        while True:
            found = spark.read.schema(schema).parquet(folder)
            newest = found.where((F.col("round") == number) & (F.col("clicks") == depth)).select("vertex")
            if newest.isEmpty():
                break
            reached = None
            for step in range(1, (FAR_STEP if depth >= NEAR_CLICKS else 1) + 1):
                newest = newest.join(links, F.col("vertex") == F.col("src")).select(F.col("dst").alias("vertex")).distinct()
                hop = newest.select("vertex", F.lit(depth + step).alias("clicks"))
                reached = hop if reached is None else reached.unionByName(hop)
            number += 1
            (reached.groupBy("vertex").agg(F.min("clicks").alias("clicks"))
             .join(found.select("vertex"), "vertex", "left_anti").write.parquet(f"{folder}/round={number}"))
            depth += step
    finally:
        links.unpersist()
    return vertices.select("vertex").join(found.select("vertex", "clicks"), "vertex", "left")


def _lot(vertex: str, number: int) -> Column:
    """A vertex with the lot that it draws in a round; the smallest lot leads."""
    return F.struct(F.xxhash64(vertex, F.lit(number)).alias("lot"), F.col(vertex).alias("vertex"))


def components(edges: DataFrame, vertices: DataFrame, work_dir: str | None = None) -> DataFrame:
    """(vertex, component, size): links followed both ways; a component is named after
    its first vertex by name.

    In each round every vertex joins the neighbour with the smallest lot, and links are
    redrawn between those joined.  New lots in every round shrink chains of any order
    by a constant factor, so rounds grow with the logarithm of the longest chain.
    """
    spark = edges.sparkSession
    folder = work_dir or scratch_dir(spark, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    links = stored(edges.where("src <> dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
                   .distinct(), "links-0")
    member = vertices.select("vertex", F.col("vertex").alias("root"))
    number = 0
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = stored(both.groupBy("a").agg(F.min(_lot("b", number)).alias("near"))
                        .select("a", F.least("near", _lot("a", number))["vertex"].alias("to")), f"joined-{number}")
        member = stored(member.join(joined, F.col("root") == F.col("a"), "left")
                        .select("vertex", F.coalesce("to", "root").alias("root")), f"member-{number}")
        number += 1
        links = stored(links.join(joined, "a").select(F.col("to").alias("x"), "b")
                       .join(joined.select(F.col("a").alias("b"), F.col("to").alias("y")), "b").where("x <> y")
                       .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), f"links-{number}")
    named = member.groupBy("root").agg(F.min("vertex").alias("component"), F.count(F.lit(1)).alias("size"))
    return member.join(named, "root").select("vertex", "component", "size")
