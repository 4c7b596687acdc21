"""PageRank in edge-list and matrix form, dense ids and top-k, on hand graphs."""

import random

import pytest
from pyspark.sql import functions as F

from meridian.operators import links as L
from meridian.operators import rank as R

# A→B, A→C, B→B, B→C, C→A, C→D, E→A; D is only a target, F an isolated page.
EDGES = [("A", "B"), ("A", "C"), ("B", "B"), ("B", "C"), ("C", "A"), ("C", "D"), ("E", "A")]
PAGES = ["A", "B", "C", "E", "F"]
AFTER_1 = {"A": 0.284722222, "B": 0.213888889, "C": 0.213888889, "D": 0.143055556, "E": 0.072222222,
           "F": 0.072222222}
AFTER_10 = {"A": 0.212568767, "B": 0.255051249, "C": 0.255051249, "D": 0.164706028, "E": 0.056311354,
            "F": 0.056311354}


@pytest.fixture()
def graph(spark):
    edges = spark.createDataFrame(EDGES, "src string, dst string")
    pages = spark.createDataFrame([(p,) for p in PAGES], "vertex string")
    return L.build_graph(edges, pages)


@pytest.mark.parametrize("steps,want", [(1, AFTER_1), (10, AFTER_10)])
def test_edge_list_pagerank(graph, tmp_dir, steps, want):
    got = {r.vertex: r.rank for r in R.pagerank(graph.edges, graph.vertices, iterations=steps,
                                                work_dir=f"{tmp_dir}/pr").collect()}
    assert got.keys() == want.keys()
    for v in want:
        assert got[v] == pytest.approx(want[v], abs=1e-9)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-12)


def test_resume_continues_from_last_step(graph, tmp_dir):
    R.pagerank(graph.edges, graph.vertices, iterations=4, work_dir=f"{tmp_dir}/pr")
    resumed = {r.vertex: r.rank for r in R.pagerank(graph.edges, graph.vertices, iterations=10,
                                                    work_dir=f"{tmp_dir}/pr").collect()}
    for v in AFTER_10:
        assert resumed[v] == pytest.approx(AFTER_10[v], abs=1e-9)


def test_reused_folder_gives_the_ranks_asked_for(graph, tmp_dir):
    def ranks(folder, **options):
        return {r.vertex: r.rank for r in R.pagerank(graph.edges, graph.vertices, work_dir=f"{tmp_dir}/{folder}", **options).collect()}
    ranks("used", iterations=4)
    for k, options in enumerate([{"iterations": 2}, {"iterations": 2, "damping": 0.5}]):
        assert ranks("used", **options) == pytest.approx(ranks(f"fresh{k}", **options), abs=1e-12)
    with pytest.raises(RuntimeError):
        ranks("short", tolerance=1e-12, max_iterations=2)


def test_convergence_takes_few_steps_where_pages_link_in_pairs(spark, tmp_dir, monkeypatch):
    # Made-up pairs of pages that link to each other, and pages that link to one of them.
    edges = [(f"p{k}", f"p{k ^ 1}") for k in range(20)] + [(f"q{k}", f"p{k * k % 20}") for k in range(30)] + [("q0", "end")]
    g = L.build_graph(spark.createDataFrame(edges, "src string, dst string"), spark.createDataFrame([("alone",)], "vertex string"))
    steps, step = [], R.pagerank_step
    monkeypatch.setattr(R, "pagerank_step", lambda *args: steps.append(1) or step(*args))
    found = {r.vertex: r.rank for r in R.pagerank(g.edges, g.vertices, tolerance=1e-10, work_dir=f"{tmp_dir}/pr", durable_every=10).collect()}
    assert len(steps) < 40
    outs = {v: [b for a, b in edges if a == v] for v in found}
    want = dict.fromkeys(found, 1 / len(found))
    for _ in range(300):
        base = (0.15 + 0.85 * sum(want[v] for v in want if not outs[v])) / len(want)
        new = dict.fromkeys(want, base)
        for a, b in edges:
            new[b] += 0.85 * want[a] / len(outs[a])
        want = new
    assert sum(abs(found[v] - want[v]) for v in want) < 1e-9 and sum(found.values()) == pytest.approx(1, abs=1e-9)


@pytest.mark.parametrize("by", ["row", "column"])
@pytest.mark.parametrize("copied", [True, False])
def test_matrix_forms_equal_edge_list(spark, graph, tmp_dir, by, copied):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m" if copied else "-1")
    dictionary = R.vertex_dictionary(graph.vertices)
    matrix = R.transition_matrix(graph.edges, dictionary)
    got = {r.vertex: r.rank for r in R.matrix_pagerank(dictionary, matrix, by=by, work_dir=f"{tmp_dir}/m").collect()}
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for v in AFTER_10:
        assert got[v] == pytest.approx(AFTER_10[v], abs=1e-9)


def test_matrix_columns_sum_to_one(graph):
    dictionary = R.vertex_dictionary(graph.vertices)
    sums = R.transition_matrix(graph.edges, dictionary).groupBy("col").agg(F.sum("weight").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-12 for r in sums)


def test_converged_is_a_fixed_point(graph, tmp_dir):
    ranks = R.pagerank(graph.edges, graph.vertices, tolerance=1e-12, work_dir=f"{tmp_dir}/c", durable_every=5)
    fixed = {r.vertex: r.rank for r in ranks.collect()}
    stepped = {r.vertex: r.rank for r in R.pagerank(graph.edges, graph.vertices, iterations=1,
                                                   initial=ranks, work_dir=f"{tmp_dir}/c2").collect()}
    assert sum(abs(fixed[v] - stepped[v]) for v in fixed) < 1e-11


def test_dense_ids_over_many_partitions(spark):
    rnd = random.Random(7)
    names = list({"".join(rnd.choice("abcXYZé~ ") for _ in range(rnd.randint(1, 6))) for _ in range(600)})
    df = spark.createDataFrame([(n,) for n in names], "vertex string")
    got = {r.vertex: r.id for r in R.dense_ids(df, partitions=7).collect()}
    want = {n: i for i, n in enumerate(sorted(names, key=lambda s: s.encode("utf-8")))}
    assert got == want


def test_top_k_keeps_ties(spark):
    ranks = spark.createDataFrame([("B", 0.3), ("C", 0.3), ("A", 0.2), ("D", 0.1)], "vertex string, rank double")
    got = [(r.position, r.vertex) for r in R.top_ranked(ranks, 3).collect()]
    assert got == [(1, "B"), (2, "C"), (3, "A")]


def test_top_k_plan_has_no_global_sort(spark):
    ranks = spark.range(1000).select(F.col("id").cast("string").alias("vertex"), F.rand(1).alias("rank"))
    plan = R.top_ranked(ranks, 10)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
