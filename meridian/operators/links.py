"""From page records to a link graph.

``extract_hrefs`` parses html (see ``meridian.functions.hrefs``);
``resolve_links`` decodes and matches hrefs with column expressions; the
graph builders are joins and keyed aggregations.  Hub pages that receive links
from most pages only ever appear as grouping keys with map-side partial
aggregation, never as one task holding their in-links — except in
``inlinks``, whose output is by definition one row per vertex.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.functions.hrefs import HREF_BATCH_SCHEMA, anchor_batches
from meridian.functions.parsing import url_decode_or_raw

# A link is a relative href (starting with '.') to an .html file whose name has
# no '~'; the name is the target.  \z anchors at the very end of the string.
LINK_PATTERN = r"^\..*/([^~]+)\.html\z"

POLICIES = ("drop", "partial")


def extract_hrefs(pages: DataFrame) -> DataFrame:
    """Per page record: hrefs inside the bodyContent div, in document order, and
    whether the html is well-formed.  No shuffle: one pass over the records."""
    return pages.select("line_id", "page", "html").mapInArrow(anchor_batches, HREF_BATCH_SCHEMA)


def drop_malformed(parsed: DataFrame, policy: str = "drop") -> DataFrame:
    """``drop`` removes ill-formed records; ``partial`` keeps the hrefs found
    before the first error."""
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}")
    return parsed.where("well_formed") if policy == "drop" else parsed


def resolve_links(parsed: DataFrame) -> DataFrame:
    """(src, dst) for every href that decodes to a relative .html link; repeats kept."""
    decoded = (parsed.select(F.col("page").alias("src"), F.explode("hrefs").alias("href"))
               .select("src", url_decode_or_raw("href").alias("decoded")))
    return (decoded.where(F.col("decoded").rlike(LINK_PATTERN))
            .select("src", F.regexp_extract("decoded", LINK_PATTERN, 1).alias("dst")))


def distinct_edges(links: DataFrame) -> DataFrame:
    """Distinct (src, dst) pairs; self-links stay."""
    return links.select("src", "dst").distinct()


def page_links(parsed: DataFrame, policy: str = "drop") -> DataFrame:
    return distinct_edges(resolve_links(drop_malformed(parsed, policy)))


def kept_page_names(parsed: DataFrame, policy: str = "drop") -> DataFrame:
    """Names of the page records that become vertices under the policy."""
    return drop_malformed(parsed, policy).select(F.col("page").alias("vertex")).distinct()


@dataclass
class LinkGraph:
    """A directed graph as two tables.

    ``edges``: distinct (src, dst).  ``vertices``: one row per vertex with
    ``has_page`` (a page record of that name was kept), ``out_degree`` and
    ``in_degree`` (distinct neighbours), and ``self_link``.
    """

    edges: DataFrame
    vertices: DataFrame


def build_graph(edges: DataFrame, page_names: DataFrame) -> LinkGraph:
    """Vertices are the union of page names and link targets, with degrees.

    One keyed aggregation over the union of three projections computes
    membership, both degrees and self-links together, so building the vertex
    table costs a single shuffle with map-side partial sums; a hub's in-links
    are counted by partial counts, never gathered in one place.
    """
    zero, one = F.lit(0), F.lit(1)
    parts = (page_names.select("vertex", one.alias("page"), zero.alias("outs"), zero.alias("ins"), zero.alias("selfs"))
             .unionByName(edges.select(F.col("src").alias("vertex"), zero.alias("page"), one.alias("outs"),
                                       zero.alias("ins"), (F.col("src") == F.col("dst")).cast("int").alias("selfs")))
             .unionByName(edges.select(F.col("dst").alias("vertex"), zero.alias("page"), zero.alias("outs"),
                                       one.alias("ins"), zero.alias("selfs"))))
    vertices = (parts.groupBy("vertex")
                .agg((F.max("page") > 0).alias("has_page"),
                     F.sum("outs").cast("long").alias("out_degree"),
                     F.sum("ins").cast("long").alias("in_degree"),
                     (F.max("selfs") > 0).alias("self_link")))
    return LinkGraph(edges=edges, vertices=vertices)


def adjacency(graph: LinkGraph) -> DataFrame:
    """One row per vertex: its sorted distinct out-links (empty when dangling),
    out-degree and the starting rank 1/N.

    A vertex's list is bounded by the links on its own page.
    """
    lists = graph.edges.groupBy("src").agg(F.sort_array(F.collect_list("dst")).alias("links"))
    return (graph.vertices.join(lists, graph.vertices.vertex == lists.src, "left")
            .select("vertex", F.coalesce("links", F.array().cast("array<string>")).alias("links"), "out_degree"))


def with_uniform_rank(adj: DataFrame, n: int) -> DataFrame:
    """Add the starting rank 1/N (N computed once, passed as a scalar)."""
    return adj.withColumn("rank", F.lit(1.0 / n) if n else F.lit(None).cast("double"))


def inlinks(graph: LinkGraph) -> DataFrame:
    """Transpose: each vertex with its in-linking sources and their out-degrees.

    The result has one row per target by definition, so a hub's list is
    gathered in one task; sources are first reduced to (src, out_degree)
    structs so the gathered rows are as small as they can be.
    """
    deg = graph.vertices.select(F.col("vertex").alias("src"), "out_degree")
    return (graph.edges.join(deg, "src")
            .groupBy(F.col("dst").alias("vertex"))
            .agg(F.sort_array(F.collect_list(F.struct("src", "out_degree"))).alias("sources"))
            .select("vertex", F.size("sources").cast("long").alias("in_degree"), "sources"))


def graph_stats(graph: LinkGraph) -> DataFrame:
    """One row: vertices, links, dangling, no_inlinks, self_links, pages, missing_pages."""
    v = graph.vertices
    return v.agg(
        F.count(F.lit(1)).alias("vertices"),
        F.coalesce(F.sum("out_degree"), F.lit(0)).cast("long").alias("links"),
        F.count_if(F.col("out_degree") == 0).alias("dangling"),
        F.count_if(F.col("in_degree") == 0).alias("no_inlinks"),
        F.count_if("self_link").alias("self_links"),
        F.count_if("has_page").alias("pages"),
        F.count_if(~F.col("has_page")).alias("missing_pages"))


def dangling_vertices(graph: LinkGraph) -> DataFrame:
    """Vertices without out-links, telling link-less pages from missing pages."""
    return (graph.vertices.where(F.col("out_degree") == 0)
            .select("vertex", "has_page", "in_degree"))
