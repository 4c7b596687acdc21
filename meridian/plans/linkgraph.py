"""The ranking job over page dumps, and the queries along its way.

Stages: read dump lines → page records (+ quarantine) → hrefs → links →
graph → PageRank (edge list or matrix form) → top 100.  Parsing is the costly
stage, so its outputs (parsed records, distinct links, vertex table) are
stored once per input under the shared checkpoint folder (links and vertices
once per policy) and reused by every later stage; ranking never re-parses the dump.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators import links as L
from meridian.operators import rank as R
from meridian.operators import reach
from meridian.session import scratch_dir, store_root
from meridian.sources import pages as page_io
from meridian.sources import reports, storage
from meridian.sources.tables import read_table, table_path


@dataclass
class StoredGraph:
    parsed: DataFrame
    graph: L.LinkGraph
    vertex_count: int
    store_dir: str


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_lines")


def parse_and_store(lines: DataFrame, parsed_dir: str, store_dir: str, policy: str = "drop") -> StoredGraph:
    """Store the parsed records, then the links and vertices of a policy.

    Parsing does not depend on the policy, so all policies share ``parsed_dir``.
    Tables that committed are reused; a stopped run goes on at the first missing one.
    """
    spark = lines.sparkSession

    def table(path: str, make) -> DataFrame:
        if not storage.committed(spark, path):
            make().write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    parsed = table(parsed_dir, lambda: L.extract_hrefs(page_io.read_page_dump(lines)))
    links = table(f"{store_dir}/links", lambda: L.page_links(parsed, policy))
    vertices = table(f"{store_dir}/vertices", lambda: L.build_graph(links, L.kept_page_names(parsed, policy)).vertices)
    return StoredGraph(parsed, L.LinkGraph(links, vertices), vertices.count(), store_dir)


def stored_graph(spark: SparkSession, tables_dir: str, policy: str = "drop") -> StoredGraph:
    """The parsed graph of a dump table, stored under a key of the input's contents."""
    store = f"{store_root(spark)}/link-graph/{storage.fingerprint(spark, table_path(tables_dir, 'page_lines'))}"
    return parse_and_store(read_lines(spark, tables_dir), f"{store}-parsed", f"{store}-{policy}", policy)


def stored_joint_graph(spark: SparkSession, tables_dir: str) -> StoredGraph:
    """The graph of the large wiki and the small ones beside it, read as one dump."""
    names = ("page_lines", "outlying_pages")
    key = "-".join(storage.fingerprint(spark, table_path(tables_dir, name)) for name in names)
    lines = read_table(spark, tables_dir, names[0]).unionByName(read_table(spark, tables_dir, names[1]))
    store = f"{store_root(spark)}/link-graph/{key}"
    return parse_and_store(lines, f"{store}-parsed", f"{store}-drop")


# ---------------------------------------------------------------- reading and parsing

def read_page_dump_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_dir(spark, "page-dump")
    return page_io.load_page_dump(read_lines(spark, tables_dir), f"{out}/pages", f"{out}/quarantine")


def page_dump_rejects_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_io.page_dump_rejects(read_lines(spark, tables_dir))


def extract_hrefs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_graph(spark, tables_dir).parsed


def page_links_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_graph(spark, tables_dir).graph.edges


def page_links_partial_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_graph(spark, tables_dir, "partial").graph.edges


# ---------------------------------------------------------------- graph

def build_link_graph_job(sg: StoredGraph, snapshot_path: str) -> DataFrame:
    """Write the graph as a snapshot (vertex, links, out_degree, rank=1/N) and N."""
    snap = L.with_uniform_rank(L.adjacency(sg.graph), sg.vertex_count)
    snap.write.mode("overwrite").parquet(snapshot_path)
    storage.write_text_file(sg.parsed.sparkSession, f"{snapshot_path}-vertex-count.txt", f"{sg.vertex_count}\n")
    return sg.parsed.sparkSession.read.parquet(snapshot_path)


def build_link_graph_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_link_graph_job(stored_graph(spark, tables_dir), f"{scratch_dir(spark, 'link-graph')}/snapshot")


def link_graph_inlinks_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.inlinks(stored_graph(spark, tables_dir).graph)


def link_graph_stats_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.graph_stats(stored_graph(spark, tables_dir).graph)


def dangling_vertices_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.dangling_vertices(stored_graph(spark, tables_dir).graph)


def page_click_depth_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks from the most linked page to every page of all wikis."""
    graph = stored_joint_graph(spark, tables_dir).graph
    return reach.click_depth(graph.edges, graph.vertices, reach.most_linked(graph.vertices))


def link_graph_components_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of pages that links join, over all wikis."""
    graph = stored_joint_graph(spark, tables_dir).graph
    return reach.components(graph.edges, graph.vertices)


def link_graph_vertex_ids_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    sg = stored_graph(spark, tables_dir)
    path = f"{scratch_dir(spark, 'vertex-ids')}/dictionary"
    R.vertex_dictionary(sg.graph.vertices).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def link_graph_matrix_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    sg = stored_graph(spark, tables_dir)
    out = scratch_dir(spark, "link-matrix")
    R.vertex_dictionary(sg.graph.vertices).write.mode("overwrite").parquet(f"{out}/dictionary")
    dictionary = spark.read.parquet(f"{out}/dictionary")
    R.transition_matrix(sg.graph.edges, dictionary).write.mode("overwrite").parquet(f"{out}/matrix")
    return spark.read.parquet(f"{out}/matrix")


# ---------------------------------------------------------------- ranking

def ranking_job(sg: StoredGraph, work_dir: str, iterations: int = R.ITERATIONS,
                top_k: int = 100) -> DataFrame:
    """Ten PageRank steps over the stored graph; each step's ranks are written
    under ``work_dir`` (a rerun with the same folder resumes), and the top k
    are written as ``vertex⇥rank`` lines, highest first."""
    ranks = R.pagerank(sg.graph.edges, sg.graph.vertices, iterations=iterations, work_dir=work_dir)
    top = R.top_ranked(ranks, top_k)
    reports.write_lines(top.orderBy("position").select(
        F.concat_ws("\t", "vertex", F.col("rank").cast("string")).alias("value")),
        f"{work_dir}/top{top_k}", single_file=True)
    return ranks


def stored_ranking_dir(sg: StoredGraph, iterations: int = R.ITERATIONS) -> str:
    """Where the ranking of a stored graph keeps its step vectors.  It sits
    beside the parsed graph, so a later job over the same input resumes from
    the last written step instead of ranking again."""
    return f"{sg.store_dir}/ranking-{iterations}"


def wiki_pagerank_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    sg = stored_graph(spark, tables_dir)
    return ranking_job(sg, stored_ranking_dir(sg))


def wiki_pagerank_partial_policy_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    sg = stored_graph(spark, tables_dir, "partial")
    return R.pagerank(sg.graph.edges, sg.graph.vertices, work_dir=scratch_dir(spark, "wiki-pagerank-partial"))


def wiki_pagerank_top100_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    sg = stored_graph(spark, tables_dir)
    return R.top_ranked(ranking_job(sg, stored_ranking_dir(sg)), 100)


def matrix_ranking_job(sg: StoredGraph, work_dir: str, by: str) -> DataFrame:
    """The matrix form: dictionary, matrix and every rank vector written as
    tables under ``work_dir``; names restored once at the end; top 100 written."""
    spark = sg.parsed.sparkSession
    R.vertex_dictionary(sg.graph.vertices).write.mode("overwrite").parquet(f"{work_dir}/dictionary")
    dictionary = spark.read.parquet(f"{work_dir}/dictionary")
    R.transition_matrix(sg.graph.edges, dictionary).write.mode("overwrite").parquet(f"{work_dir}/matrix")
    matrix = spark.read.parquet(f"{work_dir}/matrix")
    ranks = R.matrix_pagerank(dictionary, matrix, by=by, work_dir=work_dir)
    ranks.write.mode("overwrite").parquet(f"{work_dir}/ranks")
    ranks = spark.read.parquet(f"{work_dir}/ranks")
    top = R.top_ranked(ranks, 100)
    reports.write_lines(top.orderBy("position").select(
        F.concat_ws("\t", "vertex", F.col("rank").cast("string")).alias("value")),
        f"{work_dir}/top100", single_file=True)
    return ranks


def wiki_matrix_pagerank_row_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matrix_ranking_job(stored_graph(spark, tables_dir), scratch_dir(spark, "matrix-row"), "row")


def wiki_matrix_pagerank_column_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matrix_ranking_job(stored_graph(spark, tables_dir), scratch_dir(spark, "matrix-column"), "column")


def wiki_pagerank_converged_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    sg = stored_graph(spark, tables_dir)
    return R.pagerank(sg.graph.edges, sg.graph.vertices, tolerance=1e-10,
                      work_dir=scratch_dir(spark, "wiki-pagerank-converged"), durable_every=10)
