import hashlib

from meridian.llm import exact_dedup


def test_many_runs_and_batches(spark):
    # Made-up copies: one text holds a third of all rows, one identifier comes twice.
    rows = [(k, "Hot Text" if k % 3 == 0 else f"text {k % 50}" if k % 3 == 1 else f"É{k}") for k in range(600)]
    rows += [(597, "hot text"), (None, "HOT TEXT"), (-1, None), (-2, "")]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = exact_dedup.exact_duplicates(
            spark.createDataFrame(rows, "doc_id long, text string").repartition(9), fan_in=2).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(hashlib.sha256((text or "").encode().lower()).hexdigest(), []).append(doc_id)
    assert len(found) == len(rows)
    for r in found:
        group = groups[r.text_sha256]
        assert (r.keep_id, r.group_size) == (max(x for x in group if x is not None), len(group))
    assert sum(r.kept for r in found) == len(groups)
    assert exact_dedup.exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
