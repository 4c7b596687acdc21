"""Ranking jobs over a page dump against a ranking in plain Python."""

import pytest

from meridian.plans import linkgraph as jobs


def _plain_ranks(edges, names, damping=0.85, steps=10, tolerance=None):
    links = {v: [] for v in names}
    for src, dst in edges:
        links[src].append(dst)
    ranks = dict.fromkeys(names, 1 / len(names))
    while True:
        loose = sum(ranks[v] for v in names if not links[v])
        new = dict.fromkeys(names, (1 - damping + damping * loose) / len(names))
        for v, targets in links.items():
            for t in targets:
                new[t] += damping * ranks[v] / len(targets)
        moved, ranks, steps = sum(abs(new[v] - ranks[v]) for v in names), new, steps - 1
        if moved < tolerance if tolerance else steps == 0:
            return ranks


def _wanted(spark, tables_dir, policy="drop", **options):
    graph = jobs.stored_graph(spark, tables_dir, policy).graph
    return _plain_ranks([tuple(r) for r in graph.edges.select("src", "dst").collect()],
                        [r.vertex for r in graph.vertices.collect()], **options)


@pytest.mark.parametrize("name,options", [
    ("wiki_pagerank", {}), ("wiki_pagerank_partial_policy", {"policy": "partial"}), ("wiki_matrix_pagerank_row", {}),
    ("wiki_matrix_pagerank_column", {}), ("wiki_pagerank_converged", {"tolerance": 1e-10})])
def test_ranks_equal_a_plain_ranking(spark, data_root, name, options):
    found = {r.vertex: r["rank"] for r in getattr(jobs, f"{name}_query")(spark, f"{data_root}/odd").collect()}
    assert found == pytest.approx(_wanted(spark, f"{data_root}/odd", **options), abs=1e-9)


def test_top_100_are_the_highest_ranks(spark, data_root):
    wanted = _wanted(spark, f"{data_root}/odd")
    found = sorted(jobs.wiki_pagerank_top100_query(spark, f"{data_root}/odd").collect(), key=lambda r: r.position)
    assert [r["rank"] for r in found] == pytest.approx(sorted(wanted.values(), reverse=True)[:100], abs=1e-9)
    assert all(r["rank"] == pytest.approx(wanted[r.vertex], abs=1e-9) for r in found)


def test_policies_share_one_parse(spark, data_root):
    stored = [jobs.stored_graph(spark, f"{data_root}/odd", policy).parsed.inputFiles() for policy in ("drop", "partial")]
    assert stored[0] == stored[1]
