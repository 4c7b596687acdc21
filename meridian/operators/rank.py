"""PageRank over edge lists and over integer-keyed sparse matrices.

The iteration, with damping d, N vertices and D the rank held by vertices
without out-links::

    r0(v)     = 1/N                      (or a stored starting vector)
    r(k+1)(v) = (1-d)/N + d * (sum over u->v of r(k)(u)/out_degree(u) + D(k)/N)

Plan per step: the edge table is hash-partitioned by source once and kept;
each step joins the rank vector to it on the source (only the vector moves),
sums contributions per target with map-side partial sums (so a hub target
costs one partial row per task), and left-joins the sums back onto the vertex
table, which is partitioned by vertex, so every vertex keeps its row.  D is a
scalar computed from the materialised vector.  Each step's vector is written
before the next starts, which both cuts the lineage and lets a stopped run
resume from its last whole step.

Ranking to convergence would take up to 140 steps for a change of 1e-10, as groups of
pages that link only among themselves hand their rank round.  After every
``CYCLE`` steps the vector is therefore replaced by the mix of the last ones whose
change is smallest (reduced rank extrapolation), from which the steps go on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from meridian.session import checkpoint_root, scratch_dir, shuffle_partitions
from meridian.sources import storage

DAMPING = 0.85
ITERATIONS = 10

# Steps between two mixes of a ranking to convergence.
CYCLE = 6

# The row form cuts the matrix into this many bands of rows.
ROW_BANDS = 64


def _materialize(df: DataFrame, path: str | None) -> DataFrame:
    """Write to ``path`` and read back, or checkpoint reliably when no path is given."""
    if path is None:
        return df.checkpoint(eager=True)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _materialize_vector(df: DataFrame, path: str | None, key: str) -> tuple[DataFrame, float, float]:
    """Materialise a rank vector (key, out_degree, rank[, prev_rank, past]) and, in
    the same pass, measure its dangling mass and its L1 change from
    ``prev_rank`` — observed metrics ride along the write, so a step costs one
    job, not three."""
    obs = Observation()
    change = (F.sum(F.abs(F.col("rank") - F.col("prev_rank"))) if "prev_rank" in df.columns
              else F.lit(None).cast("double"))
    observed = df.observe(
        obs,
        F.coalesce(F.sum(F.when(F.col("out_degree") == 0, F.col("rank"))), F.lit(0.0)).alias("dangling"),
        change.alias("change"))
    out = _materialize(observed.select(key, "out_degree", "rank", *_past(df)), path)
    metrics = obs.get
    return out, float(metrics["dangling"] or 0.0), (float(metrics["change"]) if metrics["change"] is not None
                                                     else float("inf"))


def _past(ranks: DataFrame) -> list[str]:
    """The column with each vertex's ranks before the current one, if they are kept."""
    return [c for c in ranks.columns if c == "past"]


def _scalar(df: DataFrame, expr) -> float:
    value = df.agg(expr.alias("x")).first()["x"]
    return float(value) if value is not None else 0.0


def dangling_mass(ranks: DataFrame) -> float:
    """Total rank on vertices with out_degree 0 (0.0 when there are none)."""
    return _scalar(ranks.where(F.col("out_degree") == 0), F.sum("rank"))


def contributions(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Each edge with the rank its source passes on: rank / out_degree."""
    shares = (ranks.where(F.col("out_degree") > 0)
              .select(F.col("vertex").alias("src"), (F.col("rank") / F.col("out_degree")).alias("contribution")))
    return edges.select("src", "dst").join(shares, "src")


def pagerank_step(edges: DataFrame, ranks: DataFrame, n: int, dangling: float,
                  damping: float = DAMPING) -> DataFrame:
    """One step from ``ranks`` (vertex, out_degree, rank) to the next vector,
    with the previous rank kept as ``prev_rank`` and added to ``past``, if there is one."""
    inflow = contributions(edges, ranks).groupBy("dst").agg(F.sum("contribution").alias("inflow"))
    base = (1.0 - damping) / n + damping * dangling / n
    past = [F.array_append(c, F.col("rank")).alias(c) for c in _past(ranks)]
    return (ranks.select("vertex", "out_degree", F.col("rank").alias("prev_rank"), *past)
            .join(inflow, F.col("vertex") == F.col("dst"), "left")
            .select("vertex", "out_degree",
                    (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
                    "prev_rank", *_past(ranks)))


def _with_past(ranks: DataFrame) -> DataFrame:
    return ranks.select("vertex", "out_degree", "rank", F.array().cast("array<double>").alias("past"))


def mix_weights(ranks: DataFrame, steps: int) -> list[float]:
    """Weights, with sum 1, of the vectors after each of the last ``steps`` steps for
    which the mix of the steps' changes has the least sum of squares.

    Only the products of the changes, summed over all vertices, reach the driver.
    """
    x = [F.col("past")[k] for k in range(steps)] + [F.col("rank")]
    change = [b - a for a, b in zip(x, x[1:])]
    sums = ranks.agg(*[F.sum(change[i] * change[j]).alias(f"{i}-{j}") for i in range(steps) for j in range(i + 1)]).first()
    products = np.array([[sums[f"{max(i, j)}-{min(i, j)}"] for j in range(steps)] for i in range(steps)])
    size = np.sqrt(np.diag(products))
    # The small addend keeps changes that hardly differ from cancelling out.
    weights = np.linalg.solve(products / np.outer(size, size) + 1e-13 * np.eye(steps), 1 / size) / size
    return (weights / weights.sum()).tolist()


def _keep_partitioned(df: DataFrame, partitions: int, *keys: str | Column) -> DataFrame:
    """Hash-partition by ``keys`` and keep the result.

    A persisted relation reports its partitioning to the planner, so later
    joins on them read it in place; if an executor is lost its blocks are
    recomputed from the (short) lineage.
    """
    return df.repartition(partitions, *keys).persist(StorageLevel.MEMORY_AND_DISK)


def _prepare(edges: DataFrame, vertices: DataFrame, partitions: int) -> tuple[DataFrame, DataFrame]:
    """Partition edges by source once and keep them for every step."""
    return _keep_partitioned(edges.select("src", "dst"), partitions, "src"), vertices.select("vertex", "out_degree")


def _ranking_key(edges: DataFrame, vertices: DataFrame, initial: DataFrame | None, damping: float, mixed: bool) -> str:
    """A short key for what a ranking depends on, whatever the order of its rows."""
    parts = [repr(damping), *(["mixed"] if mixed else [])]
    for df in (edges, vertices, initial):
        if df is not None:
            row = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
            parts += [str(x) for x in row]
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def pagerank(edges: DataFrame, vertices: DataFrame, iterations: int = ITERATIONS,
             damping: float = DAMPING, initial: DataFrame | None = None,
             work_dir: str | None = None, tolerance: float | None = None,
             max_iterations: int = 1000, durable_every: int = 1) -> DataFrame:
    """Rank every vertex.

    ``vertices`` has (vertex, out_degree); ``edges`` (src, dst) distinct.
    ``initial`` (vertex, rank) gives a starting vector; NULL or missing ranks
    start at 1/N.  With ``tolerance`` the loop runs until the L1 change of a
    step falls below it, mixing the last vectors after every ``CYCLE`` steps, else exactly
    ``iterations`` steps; not getting there in ``max_iterations`` is an error.
    Step k's vector is written to ``work_dir/ranks/<key>/v=k``, where the key
    stands for the graph, the damping and the starting vector.  A rerun with the
    same ``work_dir`` resumes after the last whole step of the same ranking and
    never past the steps asked for.  ``durable_every`` > 1 writes only every k-th step
    and checkpoints the others.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    work_dir = work_dir or scratch_dir(spark, "pagerank")
    parts = shuffle_partitions(spark)
    n = vertices.count()
    if n == 0:
        return spark.createDataFrame([], "vertex string, rank double")
    e, v = _prepare(edges, vertices, parts)

    ranks_root = f"{work_dir}/ranks/{_ranking_key(e, v, initial, damping, tolerance is not None)}"
    done = storage.latest_version(spark, ranks_root, "", at_most=None if tolerance is not None else iterations)
    if done is not None and tolerance is not None:
        # The last step is repeated: it may be the one that converged.
        done = storage.latest_version(spark, ranks_root, "", at_most=done - 1)
    if done is not None:
        ranks = spark.read.parquet(f"{ranks_root}/{storage.version_name(done)}")
        d = dangling_mass(ranks)
        step = done
    else:
        if initial is None:
            start = v.withColumn("rank", F.lit(1.0 / n))
        else:
            start = (v.join(initial.select("vertex", F.col("rank").alias("r0")), "vertex", "left")
                     .select("vertex", "out_degree", F.coalesce("r0", F.lit(1.0 / n)).alias("rank")))
        ranks, d, _ = _materialize_vector(start, f"{ranks_root}/{storage.version_name(0)}", "vertex")
        step = 0
    if tolerance is not None:
        ranks = _with_past(ranks)
    held: list[float] = []  # what dangling vertices hold after each step since the last mix

    try:
        while step < (max_iterations if tolerance is not None else iterations):
            step += 1
            durable = step % durable_every == 0 or (tolerance is None and step == iterations)
            # One shuffle of the vector per step; both joins of the step read it in place.
            current = _keep_partitioned(ranks, parts, "vertex")
            ranks, d, change = _materialize_vector(
                pagerank_step(e, current, n, d, damping),
                f"{ranks_root}/{storage.version_name(step)}" if durable else None, "vertex")
            current.unpersist()
            if tolerance is None:
                continue
            if change < tolerance:
                break
            held.append(d)
            if len(held) == CYCLE:
                weights = mix_weights(ranks, CYCLE)
                after = [F.col("past")[k] for k in range(1, CYCLE)] + [F.col("rank")]
                mixed = sum((x * w for x, w in zip(after[1:], weights[1:])), after[0] * weights[0])
                ranks = _with_past(ranks.withColumn("rank", mixed))
                d, held = float(np.dot(held, weights)), []
        else:
            if tolerance is not None:
                raise RuntimeError(f"ranks still changed by {tolerance} or more after {max_iterations} steps")
    finally:
        e.unpersist()
    return ranks.select("vertex", "rank")


# ---------------------------------------------------------------- dense ids

def dense_ids(keys: DataFrame, key: str = "vertex", id_col: str = "id",
              partitions: int | None = None) -> DataFrame:
    """Number distinct ``key`` values 0..N-1 in code-point order, with no gaps.

    Range-partition and sort by key, tag rows with their partition and
    position, materialise that (the range bounds are sampled), count rows per
    partition, and add each partition's offset.  Only one count per partition
    is gathered — a table whose size is bounded by the partition count, so
    broadcasting it is safe — and no task ever holds more than its range.
    """
    spark = keys.sparkSession
    checkpoint_root(spark)
    parts = partitions or shuffle_partitions(spark)
    tagged = (keys.select(key).repartitionByRange(parts, key).sortWithinPartitions(key)
              .withColumn("_tag", F.monotonically_increasing_id())
              .select(key, F.shiftright("_tag", 33).alias("_part"),
                      F.col("_tag").bitwiseAND(F.lit((1 << 33) - 1)).alias("_pos"))
              .checkpoint(eager=True))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")
                                                       .rowsBetween(Window.unboundedPreceding, -1)))
                            .alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .select(key, (F.coalesce("_offset", F.lit(0)) + F.col("_pos")).cast("long").alias(id_col)))


def vertex_dictionary(vertices: DataFrame) -> DataFrame:
    """(vertex, id, out_degree) with dense ids by name."""
    ids = dense_ids(vertices.select("vertex"))
    return ids.join(vertices.select("vertex", "out_degree"), "vertex")


def transition_matrix(edges: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Sparse M[row=dst id, col=src id] = 1/out_degree(src), one entry per edge.

    Both endpoint names are replaced by ids.  Spark copies the dictionary to every
    task if its bytes allow; otherwise the lookups are shuffle joins, in which
    adaptive execution splits the partitions of hubs.
    """
    src = dictionary.select(F.col("vertex").alias("src"), F.col("id").alias("col"), "out_degree")
    dst = dictionary.select(F.col("vertex").alias("dst"), F.col("id").alias("row"))
    return (edges.join(src, "src").join(dst, "dst")
            .select("row", "col", (F.lit(1.0) / F.col("out_degree")).alias("weight")))


def matvec_by_row(matrix: DataFrame, vector: DataFrame) -> DataFrame:
    """(row, value) = sum over col of weight * vector[col], split by matrix row.

    A row's products are summed where its entries lie and the partial sums are
    then added, so long rows cost no task more than its share.  Spark copies the
    vector (id, rank) to every task if its bytes allow.
    """
    vec = vector.select(F.col("id").alias("col"), F.col("rank").alias("x"))
    return (matrix.join(vec, "col")
            .groupBy("row").agg(F.sum(F.col("weight") * F.col("x")).alias("value")))


def matvec_by_column(matrix: DataFrame, vector: DataFrame) -> DataFrame:
    """The same product split by matrix column: a shuffle join on the column id
    (no task holds the whole vector), partial row sums per task, then one
    shuffle to add them per row."""
    vec = vector.select(F.col("id").alias("col"), F.col("rank").alias("x")).hint("shuffle_hash")
    return (matrix.join(vec, "col")
            .groupBy("row").agg(F.sum(F.col("weight") * F.col("x")).alias("value")))


def row_blocks(matrix: DataFrame, partitions: int) -> tuple[DataFrame, DataFrame]:
    """The matrix in blocks, each a band of rows and the columns of one hash, and the
    routes: the bands in which a column has entries.  Both are kept where they lie."""
    banded = matrix.select(F.pmod("row", F.lit(ROW_BANDS)).alias("band"), "row", "col", "weight")
    blocks = _keep_partitioned(banded, partitions, "band", "col")
    return blocks, _keep_partitioned(blocks.select("band", "col").distinct(), partitions, "col")


def matvec_by_block(blocks: DataFrame, routes: DataFrame, vector: DataFrame) -> DataFrame:
    """The product over kept blocks.  Each entry of the vector (id, rank), which lies by
    id, goes to the bands that its column reaches; blocks and routes do not move.  A
    row's products are summed per block before the sums are added."""
    sent = (routes.join(vector.select(F.col("id").alias("col"), F.col("rank").alias("x")), "col")
            .select("band", "col", "x"))
    return (blocks.join(sent, ["band", "col"])
            .groupBy("row").agg(F.sum(F.col("weight") * F.col("x")).alias("value")))


def matrix_pagerank(dictionary: DataFrame, matrix: DataFrame, by: str = "row",
                    iterations: int = ITERATIONS, damping: float = DAMPING,
                    work_dir: str | None = None) -> DataFrame:
    """PageRank over integer ids: ``dictionary`` (vertex, id, out_degree) and
    ``matrix`` (row, col, weight).  Returns (id, vertex, rank); names are joined
    back once, after the last product.

    ``by='row'`` keeps the matrix in blocks of row bands, to which the vector's entries
    are sent; ``by='column'`` by column, where the vector's entries join in place.
    Neither moves the matrix after it is laid out.  Every step's vector is written under
    ``work_dir/vectors``.
    """
    if by not in ("row", "column"):
        raise ValueError("by must be 'row' or 'column'")
    spark = matrix.sparkSession
    checkpoint_root(spark)
    work_dir = work_dir or scratch_dir(spark, f"matrix-pagerank-{by}")
    parts = shuffle_partitions(spark)
    n = dictionary.count()
    if n == 0:
        return spark.createDataFrame([], "id long, vertex string, rank double")
    use_rows = by == "row"
    kept = (row_blocks(matrix, parts) if use_rows
            else (_keep_partitioned(matrix.select("row", "col", "weight"), parts, "col"),))
    ids = _keep_partitioned(dictionary.select("id", "out_degree"), parts, "id")
    product: Callable[..., DataFrame] = matvec_by_block if use_rows else matvec_by_column

    vec_root = f"{work_dir}/vectors"
    vec, d, _ = _materialize_vector(ids.withColumn("rank", F.lit(1.0 / n)),
                                    f"{vec_root}/{storage.version_name(0)}", "id")
    try:
        for step in range(1, iterations + 1):
            current = _keep_partitioned(vec, parts, "id")
            prod = product(*kept, current)
            base = (1.0 - damping) / n + damping * d / n
            new = (ids.join(prod, F.col("id") == F.col("row"), "left")
                   .select("id", "out_degree",
                           (F.lit(base) + F.lit(damping) * F.coalesce("value", F.lit(0.0))).alias("rank")))
            vec, d, _ = _materialize_vector(new, f"{vec_root}/{storage.version_name(step)}", "id")
            current.unpersist()
    finally:
        for table in (*kept, ids):
            table.unpersist()
    return (vec.join(dictionary.select("id", "vertex"), "id")
            .select("id", "vertex", "rank"))


# ---------------------------------------------------------------- top-k

def round_significant(col, digits: int = 12):
    """Round a positive double to ``digits`` significant digits."""
    return F.format_string(f"%.{digits - 1}e", col).cast("double")


def top_ranked(ranks: DataFrame, k: int = 100, order_digits: int | None = 12,
               key: str = "vertex", value: str = "rank") -> DataFrame:
    """The k highest ranks, highest first, ties broken by name.

    Ordering uses the rank rounded to ``order_digits`` significant digits (so
    last-bit noise from summation order cannot reorder near-ties); the output
    keeps the unrounded rank.  ``orderBy`` + ``limit`` plans as a per-task
    top-k followed by one merge of at most k rows per task, with no global sort.
    """
    sort_key = round_significant(F.col(value), order_digits) if order_digits else F.col(value)
    top = (ranks.where(F.col(value).isNotNull())
           .withColumn("_order", sort_key)
           .orderBy(F.desc("_order"), F.asc(key)).limit(k))
    return (top.withColumn("position", F.row_number().over(Window.orderBy(F.desc("_order"), F.asc(key))))
            .select(F.col("position").cast("int"), key, value))
