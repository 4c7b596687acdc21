import random

import pytest

from meridian.operators import links as L
from meridian.operators import reach


def graph(spark, edges, lonely=()):
    names = spark.createDataFrame([(x,) for x in lonely], "vertex string")
    return L.build_graph(spark.createDataFrame(sorted(set(edges)), "src string, dst string").repartition(3), names)


def plain_depth(edges, start):
    clicks, front = {start: 0}, [start]
    while front:
        front = sorted({b for a, b in edges if a in front and b not in clicks})
        clicks.update(dict.fromkeys(front, max(clicks.values()) + 1))
    return clicks


def plain_components(edges, vertices):
    group = {v: {v} for v in vertices}
    for a, b in edges:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for v in group[b]:
                group[v] = group[a]
    return {(v, min(g, key=lambda x: x.encode()), len(g)) for v, g in group.items()}


def made_up_edges():
    pick = random.Random(2)
    web = [(f"p{pick.randrange(40)}", f"p{pick.randrange(40)}") for _ in range(70)]
    chain = [f"{k:03}" for k in range(45)]
    shuffled = pick.sample(chain, len(chain))
    return (web + [(f"up {a}", f"up {b}") for a, b in zip(chain, chain[1:])] + [("p1", "x " + shuffled[0])]
            + [(f"x {a}", f"x {b}") for a, b in zip(shuffled, shuffled[1:])] + [("x " + shuffled[30], "x " + shuffled[5]),
               ("é", "É"), ("self", "self"), ("up 020", "p1"), *((f"p{k}", "Hub") for k in range(40)), ("Hub", "p1")])


def test_click_depth_and_components_equal_plain_searches(spark):
    edges = made_up_edges()
    g = graph(spark, edges, ["alone", "p1"])
    start = reach.most_linked(g.vertices)
    assert start == "Hub"
    clicks = plain_depth(edges, start)
    assert max(clicks.values()) > 40
    vertices = {v for e in edges for v in e} | {"alone"}
    found = {r.vertex: r.clicks for r in reach.click_depth(g.edges, g.vertices, start).collect()}
    assert found == {v: clicks.get(v) for v in vertices}
    assert {tuple(r) for r in reach.components(g.edges, g.vertices).collect()} == plain_components(edges, vertices)


def test_rounds_stay_few_on_a_long_ordered_chain(spark, tmp_dir):
    import os
    names = [f"{k:05}" for k in range(3000)]
    g = graph(spark, list(zip(names, names[1:])))
    assert {(r.component, r.size) for r in reach.components(g.edges, g.vertices, tmp_dir).collect()} == {("00000", 3000)}
    assert sum(name.startswith("joined-") for name in os.listdir(tmp_dir)) < 20


def test_ties_and_no_links(spark):
    g = graph(spark, [("a", "c"), ("a", "b")], ["d"])
    assert reach.most_linked(g.vertices) == "b"
    lone = graph(spark, [("a", "a")], ["b"])
    assert {tuple(r) for r in reach.components(lone.edges, lone.vertices).collect()} == {("a", "a", 1), ("b", "b", 1)}
