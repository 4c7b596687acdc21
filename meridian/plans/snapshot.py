"""Jobs over stored graph snapshots: reload, inspect, restart ranking, convert.

A snapshot lets ranking restart without re-parsing any pages.  Every query
cleans the raw rows the same way (``operators.snapshot.clean_snapshot``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators import rank as R
from meridian.operators import snapshot as S
from meridian.session import scratch_dir
from meridian.sources import reports
from meridian.sources.tables import read_table


def read_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "graph_snapshot")


def load_snapshot_job(raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the cleaned snapshot and a flaw report; return the cleaned table."""
    spark = raw.sparkSession
    S.clean_snapshot(raw).write.mode("overwrite").parquet(f"{out_dir}/graph")
    clean = spark.read.parquet(f"{out_dir}/graph")
    S.snapshot_flaws(raw, clean).write.mode("overwrite").parquet(f"{out_dir}/flaws")
    return clean


def load_graph_snapshot_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_snapshot_job(read_snapshot(spark, tables_dir), scratch_dir(spark, "snapshot-load"))


def _clean_stored(spark: SparkSession, tables_dir: str, purpose: str) -> tuple[DataFrame, int, str]:
    out = scratch_dir(spark, purpose)
    clean = load_snapshot_job(read_snapshot(spark, tables_dir), out)
    return clean, clean.count(), out


def snapshot_dangling_mass_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.dangling_summary(S.clean_snapshot(read_snapshot(spark, tables_dir)))


def snapshot_contributions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean, n, _ = _clean_stored(spark, tables_dir, "snapshot-contributions")
    return S.snapshot_contributions(clean, n)


def rank_snapshot(clean: DataFrame, iterations: int, work_dir: str, use_stored: bool) -> DataFrame:
    initial = clean.select("vertex", "rank") if use_stored else None
    return R.pagerank(S.snapshot_edges(clean), clean.select("vertex", "out_degree"),
                      iterations=iterations, initial=initial, work_dir=work_dir)


def snapshot_pagerank_step_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean, _, out = _clean_stored(spark, tables_dir, "snapshot-step")
    return rank_snapshot(clean, 1, f"{out}/rank", use_stored=True)


def resume_pagerank_job(raw: DataFrame, work_dir: str, iterations: int = R.ITERATIONS) -> DataFrame:
    """Restart ranking from a stored snapshot and write a new snapshot
    (vertex, links, rank) in the same layout after the last step."""
    spark = raw.sparkSession
    clean = load_snapshot_job(raw, work_dir)
    ranks = rank_snapshot(clean, iterations, f"{work_dir}/rank", use_stored=True)
    (clean.select("vertex", "links").join(ranks, "vertex")
     .write.mode("overwrite").parquet(f"{work_dir}/snapshot-out"))
    return spark.read.parquet(f"{work_dir}/snapshot-out").select("vertex", "rank")


def resume_pagerank_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resume_pagerank_job(read_snapshot(spark, tables_dir), scratch_dir(spark, "resume-pagerank"))


def snapshot_rank_drift_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vertex: its stored rank (r0), the rank after resuming ten steps, and
    the change, to judge whether the stopped run had converged."""
    out = scratch_dir(spark, "snapshot-drift")
    clean = load_snapshot_job(read_snapshot(spark, tables_dir), out)
    n = clean.count()
    resumed = rank_snapshot(clean, R.ITERATIONS, f"{out}/rank", use_stored=True)
    return (S.starting_ranks(clean, n).select("vertex", F.col("rank").alias("stored_rank"))
            .join(resumed.withColumnRenamed("rank", "resumed_rank"), "vertex")
            .withColumn("change", F.col("resumed_rank") - F.col("stored_rank")))


def snapshot_pagerank_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean, _, out = _clean_stored(spark, tables_dir, "snapshot-pagerank")
    return rank_snapshot(clean, R.ITERATIONS, f"{out}/rank", use_stored=False)


def snapshot_top100_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_snapshot(spark, tables_dir)
    stored = raw.where(F.col("rank").isNotNull()).select("vertex", "rank").dropDuplicates(["vertex"])
    return R.top_ranked(stored, 100, order_digits=None)


def snapshot_matrix_job(raw: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Integer-keyed form: dictionary (id, vertex, out_degree, rank=r0), sparse
    matrix (row, col, weight) and rank vector (id, rank) as sibling tables."""
    spark = raw.sparkSession
    clean = load_snapshot_job(raw, out_dir)
    n = clean.count()
    S.snapshot_dictionary(clean, n).write.mode("overwrite").parquet(f"{out_dir}/dictionary")
    dictionary = spark.read.parquet(f"{out_dir}/dictionary")
    R.transition_matrix(S.snapshot_edges(clean), dictionary).write.mode("overwrite").parquet(f"{out_dir}/matrix")
    dictionary.select("id", "rank").write.mode("overwrite").parquet(f"{out_dir}/ranks")
    return dictionary, spark.read.parquet(f"{out_dir}/matrix")


def snapshot_matrix_tables_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    dictionary, _ = snapshot_matrix_job(read_snapshot(spark, tables_dir), scratch_dir(spark, "snapshot-matrix"))
    return dictionary


def _matvec(spark: SparkSession, tables_dir: str, by: str) -> DataFrame:
    dictionary, matrix = snapshot_matrix_job(read_snapshot(spark, tables_dir),
                                             scratch_dir(spark, f"snapshot-matvec-{by}"))
    product = (R.matvec_by_row if by == "row" else R.matvec_by_column)(matrix, dictionary)
    return (product.join(dictionary.select(F.col("id").alias("row"), "vertex"), "row")
            .select(F.col("row").alias("id"), "vertex", "value"))


def snapshot_matvec_by_row_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _matvec(spark, tables_dir, "row")


def snapshot_matvec_by_column_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _matvec(spark, tables_dir, "column")


def export_snapshot_text_job(raw: DataFrame, out_dir: str) -> DataFrame:
    """Write ``name⇥links:rank`` text lines for the cleaned snapshot."""
    spark = raw.sparkSession
    lines = S.snapshot_lines(S.clean_snapshot(raw))
    lines.write.mode("overwrite").parquet(f"{out_dir}/lines")
    lines = spark.read.parquet(f"{out_dir}/lines")
    reports.write_lines(lines.select(F.col("line").alias("value")), f"{out_dir}/text")
    return lines


def export_graph_snapshot_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_snapshot_text_job(read_snapshot(spark, tables_dir), scratch_dir(spark, "snapshot-text"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw table (registered as ``graph_snapshot``) that
# state what each query returns; PageRank is unrolled one CTE per step.

_CLEAN_SNAPSHOT_CTES = """
rows AS (SELECT DISTINCT ON (vertex) vertex, links, rank FROM graph_snapshot),
targets AS (SELECT DISTINCT unnest(links) AS vertex FROM rows),
names AS (SELECT vertex FROM rows UNION SELECT vertex FROM targets WHERE vertex IS NOT NULL),
clean AS (
  SELECT nm.vertex,
         list_sort(list_distinct(coalesce(r.links, []::VARCHAR[]))) AS links,
         len(list_distinct(coalesce(r.links, []::VARCHAR[])))::BIGINT AS out_degree,
         r.rank, r.vertex IS NOT NULL AS has_row
  FROM names nm LEFT JOIN rows r ON nm.vertex = r.vertex),
n AS (SELECT count(*)::DOUBLE AS n FROM clean),
r0 AS (SELECT c.vertex, c.out_degree, coalesce(c.rank, 1.0e0 / n.n) AS rank FROM clean c CROSS JOIN n),
edges AS (SELECT vertex AS src, unnest(links) AS dst FROM clean)
"""

CLEAN_SNAPSHOT_SQL = f"WITH {_CLEAN_SNAPSHOT_CTES} SELECT vertex, links, out_degree, rank, has_row FROM clean"

SNAPSHOT_DANGLING_MASS_SQL = f"""
WITH {_CLEAN_SNAPSHOT_CTES}
SELECT count(*)::BIGINT AS vertices, count(*) FILTER (WHERE out_degree = 0)::BIGINT AS dangling,
       coalesce(sum(rank) FILTER (WHERE out_degree = 0), 0.0) AS dangling_mass, sum(rank) AS total_mass
FROM r0
"""

SNAPSHOT_CONTRIBUTIONS_SQL = f"""
WITH {_CLEAN_SNAPSHOT_CTES}
SELECT e.src, e.dst, r0.rank / r0.out_degree AS contribution FROM edges e JOIN r0 ON e.src = r0.vertex
"""


def snapshot_pagerank_sql(steps: int, stored_start: bool) -> str:
    """DuckDB PageRank over the cleaned snapshot, ``steps`` steps unrolled."""
    start = "r0" if stored_start else "u0"
    ctes = [_CLEAN_SNAPSHOT_CTES.strip(),
            "u0 AS (SELECT c.vertex, c.out_degree, 1.0e0 / n.n AS rank FROM clean c CROSS JOIN n)"]
    prev = start
    for k in range(1, steps + 1):
        ctes.append(f"""s{k} AS MATERIALIZED (
  SELECT c.vertex, c.out_degree,
         0.15e0 / n.n + 0.85e0 * (coalesce(i.inflow, 0.0) + d.mass / n.n) AS rank
  FROM {prev} c CROSS JOIN n
  CROSS JOIN (SELECT coalesce(sum(rank), 0.0) AS mass FROM {prev} WHERE out_degree = 0) d
  LEFT JOIN (SELECT e.dst, sum(p.rank / p.out_degree) AS inflow
             FROM edges e JOIN {prev} p ON e.src = p.vertex GROUP BY e.dst) i ON i.dst = c.vertex)""")
        prev = f"s{k}"
    return "WITH " + ",\n".join(ctes) + f"\nSELECT vertex, rank FROM {prev}"


SNAPSHOT_PAGERANK_STEP_SQL = snapshot_pagerank_sql(1, stored_start=True)
RESUMED_PAGERANK_SQL = snapshot_pagerank_sql(10, stored_start=True)
SNAPSHOT_PAGERANK_SQL = snapshot_pagerank_sql(10, stored_start=False)

SNAPSHOT_TOP100_SQL = """
SELECT row_number() OVER (ORDER BY rank DESC, vertex)::INTEGER AS position, vertex, rank
FROM (SELECT DISTINCT ON (vertex) vertex, rank FROM graph_snapshot WHERE rank IS NOT NULL)
ORDER BY rank DESC, vertex LIMIT 100
"""

SNAPSHOT_DICTIONARY_SQL = f"""
WITH {_CLEAN_SNAPSHOT_CTES}
SELECT (row_number() OVER (ORDER BY vertex) - 1)::BIGINT AS id, vertex, out_degree, rank FROM r0
"""

SNAPSHOT_MATVEC_SQL = f"""
WITH {_CLEAN_SNAPSHOT_CTES},
ids AS (SELECT (row_number() OVER (ORDER BY vertex) - 1)::BIGINT AS id, vertex FROM clean)
SELECT ids.id, e.dst AS vertex, sum(r0.rank / r0.out_degree) AS value
FROM edges e JOIN r0 ON e.src = r0.vertex JOIN ids ON ids.vertex = e.dst
GROUP BY ids.id, e.dst
"""

SNAPSHOT_RANK_DRIFT_SQL = f"""
WITH resumed AS ({RESUMED_PAGERANK_SQL}),
{_CLEAN_SNAPSHOT_CTES}
SELECT r0.vertex, r0.rank AS stored_rank, resumed.rank AS resumed_rank, resumed.rank - r0.rank AS change
FROM r0 JOIN resumed ON r0.vertex = resumed.vertex
"""
