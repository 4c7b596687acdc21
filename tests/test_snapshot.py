"""Snapshot cleaning, ranking from a snapshot and the text layout."""

import pytest

from table_checks import assert_same_rows, duck_for
from meridian.operators import snapshot as S
from meridian.plans import snapshot as jobs

CASES = [
    ("load_graph_snapshot", jobs.CLEAN_SNAPSHOT_SQL),
    ("snapshot_dangling_mass", jobs.SNAPSHOT_DANGLING_MASS_SQL),
    ("snapshot_contributions", jobs.SNAPSHOT_CONTRIBUTIONS_SQL),
    ("snapshot_pagerank_step", jobs.SNAPSHOT_PAGERANK_STEP_SQL),
    ("resume_pagerank", jobs.RESUMED_PAGERANK_SQL),
    ("snapshot_top100", jobs.SNAPSHOT_TOP100_SQL),
    ("snapshot_matvec_by_row", jobs.SNAPSHOT_MATVEC_SQL),
    ("snapshot_matvec_by_column", jobs.SNAPSHOT_MATVEC_SQL),
    ("snapshot_matrix_tables", jobs.SNAPSHOT_DICTIONARY_SQL),
    ("snapshot_rank_drift", jobs.SNAPSHOT_RANK_DRIFT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql_on_odd_rows(spark, data_root, name, sql):
    d = f"{data_root}/odd"
    assert_same_rows(getattr(jobs, f"{name}_query")(spark, d).collect(), duck_for(d).sql(sql).fetchall())


@pytest.fixture()
def raw(spark):
    # Made-up snapshot rows: a repeat, NULL links, a NULL rank, a repeated and a
    # self link, names with the text layout's delimiters, a target without a row.
    rows = [("A", ["B", "B", "A"], 0.5), ("A", ["B", "B", "A"], 0.5), ("B", None, 0.25),
            ("C,1", ["A", "x:y%\t"], None), ("D", [], 0.1)]
    return spark.createDataFrame(rows, "vertex string, links array<string>, rank double")


def test_clean(raw):
    got = {r.vertex: (r.links, r.out_degree, r.rank, r.has_row) for r in S.clean_snapshot(raw).collect()}
    assert got == {"A": (["A", "B"], 2, 0.5, True), "B": ([], 0, 0.25, True), "C,1": (["A", "x:y%\t"], 2, None, True),
                   "D": ([], 0, 0.1, True), "x:y%\t": ([], 0, None, False)}


def test_dangling_summary(raw):
    (row,) = S.dangling_summary(S.clean_snapshot(raw)).collect()
    assert (row.vertices, row.dangling) == (5, 3)
    assert row.dangling_mass == pytest.approx(0.25 + 0.1 + 0.2)
    assert row.total_mass == pytest.approx(0.5 + 0.25 + 0.2 + 0.1 + 0.2)


def test_text_round_trip(spark, raw, tmp_dir):
    clean = S.clean_snapshot(raw)
    lines = S.snapshot_lines(clean)
    lines.select("line").write.text(f"{tmp_dir}/text")
    back = S.parse_snapshot_lines(spark.read.text(f"{tmp_dir}/text"))
    want = sorted((r.vertex, tuple(r.links), r.rank) for r in clean.collect())
    got = sorted((r.vertex, tuple(r.links), r.rank) for r in back.collect())
    assert got == want
    (line,) = [r.line for r in lines.collect() if r.vertex == "C,1"]
    assert line == "C%2C1\tA,x%3Ay%25%09:"


def test_resume_mass_law(spark, data_root):
    d = f"{data_root}/sf0.001"
    (summary,) = jobs.snapshot_dangling_mass_query(spark, d).collect()
    total = sum(r.rank for r in jobs.resume_pagerank_query(spark, d).collect())
    assert total == pytest.approx(1 + 0.85 ** 10 * (summary.total_mass - 1), abs=1e-9)


def test_text_round_trip_on_odd_snapshot(spark, data_root, tmp_dir):
    raw = jobs.read_snapshot(spark, f"{data_root}/odd")
    jobs.export_snapshot_text_job(raw, tmp_dir)
    back = S.parse_snapshot_lines(spark.read.text(f"{tmp_dir}/text"))
    want = sorted((r.vertex, tuple(r.links), r.rank) for r in S.clean_snapshot(raw).collect())
    got = sorted((r.vertex, tuple(r.links), r.rank) for r in back.collect())
    assert got == want


def test_saved_text_is_read_by_path_with_carriage_returns(spark, tmp_dir):
    raw = spark.createDataFrame([("a\rb", ["c", "a\rb"], 0.5), ("c", [], None)], "vertex string, links array<string>, rank double")
    jobs.export_snapshot_text_job(raw, tmp_dir)
    back = S.read_snapshot_text(spark, f"{tmp_dir}/text")
    assert sorted(tuple(r) for r in back.collect()) == [("a\rb", ["a\rb", "c"], 0.5), ("c", [], None)]
