"""A Merkle manifest of a dataset: digests that prove which rows belong to it.

Every row is a leaf.  The leaves of one tree, in the order of their keys, are hashed
in runs of ``RUN`` neighbours until one node is left; the roots of all trees are
hashed in the same way to the root of the dataset.

A level of a tree is one long hex text, kept in aligned blocks: fixed-width parts of
it are hashed to the parents, and what lies on either side of a node in its run are
its siblings.  Blocks are levelled independently, and their tops are the leaves of
the next round, so no task holds more than ``RUN ** BLOCK_LEVELS`` nodes.  All steps
are SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from meridian.llm.common import read_table, stored
from meridian.session import scratch_dir, shuffle_partitions

RUN = 8
BLOCK_LEVELS = 4
_DIGEST = 64  # hex digits of a SHA-256


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a row's fields: ``-`` for null, else length in bytes, ``:`` and value."""
    def part(field: Column) -> Column:
        text = field.cast("string")
        return F.when(field.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))
    return F.sha2(F.concat(*[part(f) for f in fields]), 256)


def parents(level: Column) -> Column:
    """The level above, from the hex digits of a level as bytes."""
    width = RUN * _DIGEST
    runs = F.sequence(F.lit(0), F.floor((F.octet_length(level) - 1) / width).cast("int"))
    return F.array_join(F.transform(runs, lambda k: F.sha2(F.substring(level, k * width + 1, F.lit(width)), 256)),
                        "").cast("binary")


def siblings(level: Column, height: int, place: Column) -> Column:
    """(before, after): what surrounds a block's node in its run at ``height``.
    ``place`` is that of a leaf under the node."""
    node = F.floor(place / RUN ** height).cast("int")
    inside, start = node % RUN, (node - node % RUN) * _DIGEST
    return F.struct(F.substring(level, start + 1, inside * _DIGEST).alias("before"),
                    F.substring(level, start + (inside + 1) * _DIGEST + 1, (RUN - 1 - inside) * _DIGEST).alias("after"))


def in_order(leaves: DataFrame, folder: str) -> DataFrame:
    """Add ``position`` in the tree, by key, and ``depth``, the tree's levels above
    its leaves.  A large tree is sorted by many tasks; only counts per task are summed."""
    tagged = stored(leaves.repartitionByRange(shuffle_partitions(leaves.sparkSession), "tree", "key", "digest")
                    .sortWithinPartitions("tree", "key", "digest").withColumn("_tag", F.monotonically_increasing_id()),
                    f"{folder}/sorted").withColumn("_part", F.shiftright("_tag", 33))
    counts = tagged.groupBy("tree", "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_tag").alias("_first"))
    whole = W.partitionBy("tree")
    before = whole.orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    size = F.sum("_n").over(whole)
    starts = counts.select(
        F.col("tree").alias("_tree"), F.col("_part").alias("_p"),
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.size(F.filter(F.sequence(F.lit(0), F.lit(20)), lambda k: F.pow(F.lit(RUN), k) < size)).alias("depth"))
    return tagged.join(starts, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("_part") == F.col("_p"))).withColumn(
        "position", F.col("_tag") + F.col("_shift")).drop("_tag", "_part", "_tree", "_p", "_shift")


def level_blocks(nodes: DataFrame, kept: list[str]) -> DataFrame:
    """Blocks of (tree, position, depth, digest) with their levels and ``top``, the one
    node that is left.  ``members`` holds the columns ``kept`` of every node, in order."""
    size = RUN ** BLOCK_LEVELS
    blocks = nodes.groupBy("tree", F.floor(F.col("position") / size).alias("block"), "depth").agg(
        F.sort_array(F.collect_list(F.struct("position", "digest", *kept))).alias("members")).withColumn(
        "level_0", F.array_join("members.digest", "").cast("binary"))
    for height in range(1, BLOCK_LEVELS + 1):
        blocks = blocks.withColumn(f"level_{height}", F.when(F.col("depth") >= height, parents(F.col(f"level_{height - 1}"))))
    top = F.coalesce(*[F.col(f"level_{k}") for k in range(BLOCK_LEVELS, -1, -1)]).cast("string")
    return blocks.withColumn("top", top).drop(f"level_{BLOCK_LEVELS}")


def grow(nodes: DataFrame, kept: list[str], folder: str) -> tuple[list[DataFrame], DataFrame]:
    """Hash ordered nodes round by round; returns the blocks of each round and the
    roots (tree, digest)."""
    rounds = []
    while True:
        blocks = stored(level_blocks(nodes, kept), f"{folder}/round-{len(rounds)}")
        rounds.append(blocks)
        nodes = blocks.select("tree", F.col("block").alias("position"), F.col("top").alias("digest"),
                              F.greatest(F.col("depth") - BLOCK_LEVELS, F.lit(0)).alias("depth"))
        if blocks.filter(F.col("depth") > BLOCK_LEVELS).isEmpty():
            return rounds, nodes.select("tree", "digest")
        kept = []


def with_paths(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Blocks with ``path`` added to their members: the siblings on the way to the
    root.  ``above`` holds the path of each block's top as (tree, position, path)."""
    above = above.withColumnsRenamed({"tree": "_tree", "position": "_position"})
    levels = lambda place: F.array(*[siblings(F.col(f"level_{k}"), k, place) for k in range(BLOCK_LEVELS)])
    near = lambda place: F.slice(levels(place), F.lit(1), F.least("depth", F.lit(BLOCK_LEVELS)))
    return blocks.join(above, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_position"))).withColumn(
        "members", F.transform("members", lambda m, i: m.withField("path", F.concat(near(i), F.col("path"))))).drop(
        "_tree", "_position", "path")


def member_paths(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """The blocks of the first round with the path of every member."""
    carried = [c for c in above.columns if c not in ("tree", "position", "path")]
    for blocks in reversed(rounds[1:]):
        above = with_paths(blocks, above).select("tree", *carried, F.explode("members").alias("m")).select(
            "tree", *carried, "m.position", "m.path")
    return with_paths(rounds[0], above)


def joined_siblings(path: Column) -> Column:
    return F.aggregate(path, F.lit("").cast("binary"), lambda done, s: F.concat(done, s["before"], s["after"]))


def folded(path: Column, leaf: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["before"], node.cast("binary"), s["after"]), 256))


def prove(leaves: DataFrame, folder: str | None = None) -> DataFrame:
    """Build the manifest of ``leaves`` and check every row against it.

    ``leaves`` has tree, key, digest and claimed: the digest of the row as somebody
    holds it now, null if nobody does, which checks the row as it was.  Returns key,
    leaf, subroot, root, proof_sha256 (the hash of all siblings up to the root),
    folded_root (computed from the claimed digest and the siblings) and verified.
    Trees with a null name come first.  Repeated keys are leaves of their own; a null
    key sorts first; an empty table has no root and gives no row.  The manifest's
    levels stay in ``folder``, by default a fresh one under the checkpoint folder.
    """
    folder = folder or scratch_dir(leaves.sparkSession, "manifest")
    leaves = stored(leaves.select("tree", "key", "digest", "claimed"), f"{folder}/leaves")
    rounds, subroots = grow(in_order(leaves, folder), ["key", "claimed"], folder)
    # The trees' roots are the leaves of one more tree, keyed by name.
    names = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("key"), "digest")
    top_rounds, root = grow(in_order(names, f"{folder}/top"), ["key"], f"{folder}/top")
    start = root.select("tree", F.lit(0).alias("position"), F.col("digest").alias("root"),
                        F.array().cast("array<struct<before:binary,after:binary>>").alias("path"))
    above = member_paths(top_rounds, start).select("root", F.explode("members").alias("m")).select(
        F.col("m.key").alias("tree"), F.lit(0).alias("position"), F.col("m.digest").alias("subroot"), "root", "m.path")
    rows = F.transform("members", lambda m: F.struct(
        m["key"].alias("key"), m["digest"].alias("leaf"), F.sha2(joined_siblings(m["path"]), 256).alias("proof_sha256"),
        folded(m["path"], F.coalesce(m["claimed"], m["digest"])).alias("folded_root")))
    return member_paths(rounds, above).select("subroot", "root", F.explode(rows).alias("r")).select(
        "r.key", "r.leaf", "subroot", "root", "r.proof_sha256", "r.folded_root",
        (F.col("r.folded_root") == F.col("root")).alias("verified"))


def manifest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents, a tree for each language, checked against a copy
    in which a third of the texts has been lower-cased."""
    docs = read_table(spark, tables_dir, "documents")
    digest = lambda text: record_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], text)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    return prove(docs.select(
        F.col("lang").alias("tree"), F.col("doc_id").alias("key"), digest(F.col("text")).alias("digest"),
        F.when(changed, digest(F.translate("text", capitals, capitals.lower()))).alias("claimed"))
    ).withColumnRenamed("key", "doc_id")
