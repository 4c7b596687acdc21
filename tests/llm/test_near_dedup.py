import os
import random

from meridian.llm import near_dedup


def _expected(docs, n, percent):
    sets = {}
    for doc_id, text in docs:
        w = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(w[i:i + n]) for i in range(max(len(w) - n + 1, 1))} if w else set()
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i
    ids = sorted(sets)
    for x, i in enumerate(ids):
        for j in ids[x + 1:]:
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                a, b = sorted((root(i), root(j)))
                group[b] = a
    return {i: (len(sets[i]), root(i)) for i in ids}


def _check(spark, docs, n, percent):
    found = near_dedup.similar_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(4), n, percent).collect()
    assert len(found) == len(docs)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _expected(docs, n, percent)


def _copies(seed):
    """Made-up texts of many lengths with edits around the threshold."""
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(300)]
    base = [[rng.choice(words) for _ in range(rng.choice([1, 3, 4, 8, 20, 60, 200, 900]))] for _ in range(14)]
    docs = []
    for doc_id in rng.sample(range(10_000), 150):
        text = list(rng.choice(base))
        for _ in range(rng.randrange(1 + len(text) // 25)):
            text[rng.randrange(len(text))] = rng.choice(words)
        docs.append((doc_id, " ".join(text)))
    return docs + [(-1, None), (-2, ""), (-3, " \n"), (-4, "É é"), (-5, "é É")]


def test_matches_comparison_of_all_pairs(spark):
    _check(spark, _copies(1), 4, 85)


def test_groups_larger_than_a_tile(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE", 7)
    _check(spark, _copies(2), 5, 80)


def test_groups_with_more_text_than_a_tile(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE_BYTES", 3_000)
    _check(spark, _copies(3), 5, 80)
    members = spark.createDataFrame([(1, k, 1_000) for k in range(12)], "group long, set_key long, bytes long")
    held = near_dedup._tiles(members, near_dedup._group_parts(members)).groupBy("tile").count().collect()
    assert len(held) > 1 and max(r["count"] for r in held) < 12


def test_large_groups_of_copies_are_dealt_in_proportion(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE", 20)
    members = spark.range(2_000).selectExpr("1L AS group", "id AS set_key", "0L AS bytes")
    parts = near_dedup._group_parts(members)
    assert near_dedup._tiles(members, parts).count() < 1.5 * 2_000
    # All but five are joined: the five must meet everyone and each other, and nobody else needs to meet.
    joined = spark.range(5, 2_000).selectExpr("id AS node", "5L AS component")
    pairs = near_dedup._tile_pairs(members, joined)
    assert pairs.count() < 1.5 * 2_000
    met = pairs.join(pairs.filter("set_key < 5").toDF("tile", "apart"), "tile").select("set_key", "apart").distinct()
    assert met.count() == 5 * 2_000
    assert near_dedup._tile_pairs(members, spark.range(2_000).selectExpr("id AS node", "5L AS component")).count() == 0


def test_members_apart_all_meet(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE", 7)
    members = spark.range(60).selectExpr("1L AS group", "id AS set_key", "0L AS bytes")
    # Two components larger than a tile, one smaller, and single members.
    joined = spark.range(45).selectExpr("id AS node", "CASE WHEN id < 20 THEN 0L WHEN id < 40 THEN 20L ELSE 40L END AS component")
    pairs = near_dedup._tile_pairs(members, joined)
    met = {tuple(r) for r in pairs.join(pairs.toDF("tile", "other"), "tile").select("set_key", "other").distinct().collect()}
    of = {r.node: r.component for r in joined.collect()}
    assert {(a, b) for a in range(60) for b in range(60) if of.get(a, a) != of.get(b, b)} <= met


def test_odd_table(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    found = near_dedup.similar_documents(docs, 4, 85).collect()
    assert len(found) == docs.count()
    assert near_dedup.similar_documents(docs.limit(0)).count() == 0
    assert near_dedup.without_similar(docs).columns == docs.columns
