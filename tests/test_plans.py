"""Physical-plan shape: one exchange for station means, pruned scans, no
Python evaluation outside the anchor scan and the patch views, and no edge shuffle
per PageRank step."""

from pyspark.sql import functions as F

from meridian.operators import climate, patches
from meridian.operators import rank as R
from meridian.plans import climate as climate_jobs
from meridian.plans import ensemble as patch_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_station_means_one_exchange_and_pruned_scan(spark, data_root):
    plan = _plan(climate.station_means(climate_jobs.read_raw(spark, f"{data_root}/sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "ReadSchema: struct<station:string,element:string,value:string>" in plan
    assert "PushedFilters: [In(element" in plan or "In(element" in plan


def test_patch_views_are_one_arrow_pass_without_exchange(spark, data_root):
    plan = _plan(patches.augment(patch_jobs.training_rows(patch_jobs.read_labeled(spark, f"{data_root}/sf0.001"))))
    assert plan.count("MapInArrow") == 1 and "Exchange" not in plan
    assert not any(node in plan for node in PYTHON_NODES if node != "MapInArrow")


def _shuffled_columns(node) -> list[list[str]]:
    """The columns that each exchange of a finished plan moves; plans that filled kept
    tables are not part of it."""
    kind = node.getClass().getSimpleName()
    inner = {"AdaptiveSparkPlanExec": "executedPlan", "ShuffleQueryStageExec": "plan", "ResultQueryStageExec": "plan",
             "TableCacheQueryStageExec": "plan"}.get(kind)
    children = [getattr(node, inner)()] if inner else [node.children().apply(k) for k in range(node.children().size())]
    found = [columns for child in children for columns in _shuffled_columns(child)]
    if kind == "ShuffleExchangeExec":
        found.append([node.output().apply(k).name() for k in range(node.output().size())])
    return found


def test_row_form_does_not_shuffle_the_matrix(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        matrix = spark.createDataFrame([(0, 1, 1.0), (1, 0, 0.5), (2, 0, 0.5)], "row long, col long, weight double")
        vector = R._keep_partitioned(spark.createDataFrame([(k, 1 / 3) for k in range(3)], "id long, rank double"), parts, "id")
        product = R.matvec_by_block(*R.row_blocks(matrix, parts), vector)
        assert {(r.row, round(r.value, 9)) for r in product.collect()} == {
            (0, round(1 / 3, 9)), (1, round(1 / 6, 9)), (2, round(1 / 6, 9))}
        # Only the partial sums and the vector's entries, on their way to the bands, move.
        assert sorted(_shuffled_columns(product._jdf.queryExecution().executedPlan())) == [["band", "col", "x"], ["row", "sum"]]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_pagerank_step_does_not_shuffle_edges(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("a", "c")], "src string, dst string")
        vertices = spark.createDataFrame([("a", 2), ("b", 1), ("c", 0)], "vertex string, out_degree long")
        e, v = R._prepare(edges, vertices, parts)
        ranks = R._keep_partitioned(v.withColumn("rank", F.lit(1 / 3)), parts, "vertex")
        step = R.pagerank_step(e, ranks, 3, 1 / 3)
        step.collect()
        final = step._jdf.queryExecution().executedPlan().toString().split("\n+- == Initial Plan ==")[0]
        # the kept edges and vector are joined in place: the only exchange the
        # planner adds is the one for the per-target partial sums
        assert final.count("ENSURE_REQUIREMENTS") == 1
        assert "Exchange hashpartitioning(dst" in final
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
