import random

import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from meridian.llm import near_dedup, pieces


def sentences(seed, n):
    """Made-up lines of ten words."""
    pick = random.Random(seed)
    word = lambda: "".join(pick.choice("aeioubdfglmnrst") for _ in range(5))
    return [" ".join(word() for _ in range(10)) for _ in range(n)]


def test_all_stages(spark, tmp_dir):
    base = sentences(1, 12)
    texts = {k: "\n".join(sentences(k, 8)) for k in range(100, 160)}
    texts |= {1: "\n".join(base), 2: "\n".join(base), 3: "\n".join(base[:-1] + ["one other end"]), 4: None, 5: ""}
    texts |= {6: "\n".join(sentences(6, 6) + base[:2]), 7: "A short list\nof few words\n" + "\n".join(sentences(7, 1))}
    toxic = {k: f"you {w} idiot scum {w} hate {w}\n" + "\n".join(sentences(k, 1)) for k, w in zip(range(200, 240), "xyz" * 14)}
    rows = [(k, t, "en", f"s{k % 3}", None if t is None else len(t)) for k, t in (texts | toxic).items()]
    rows += [(None, "\n".join(sentences(900 + k, 4)), None, None, 9) for k in range(3)] + [rows[0], rows[0]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(
        f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k >= 200)) for k in [*range(100, 160), *range(200, 240)]],
                          "doc_id long, quality int, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_dir}/documents.parquet")
    seen = {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, tmp_dir).write.parquet(f"{tmp_dir}/{number}")
        docs = spark.read.parquet(f"{tmp_dir}/{number}")
        seen[name] = docs.collect()
    for name in ("toxicity", "line dedup", "near duplicates", "mixing"):
        assert set(seen[name][0].asDict()) == {"doc_id", "text", "lang", "source", "n_chars"}
    ids = {name: [r.doc_id for r in rows] for name, rows in seen.items()}
    assert sum(k in ids["toxicity"] for k in toxic) < 5 and sum(k in ids["toxicity"] for k in texts) > 60
    after = {r.doc_id: r.text for r in seen["line dedup"]}
    assert after[1] == texts[1] and 2 not in after and 3 not in after  # copies leave no scraps
    assert after[6] == "\n".join(sentences(6, 6)) and after[7] == texts[7]
    assert ids["near duplicates"].count(None) == 3 and ids["near duplicates"].count(100) == 1
    library = sentencepiece.SentencePieceProcessor(model_proto=pieces.read_model())
    mixed = {r.doc_id: r.text for r in seen["mixing"] if r.doc_id is not None}
    assert seen["pieces"]
    for r in seen["pieces"]:
        if r.doc_id is not None:
            assert (r.token_ids or []) == library.encode(mixed[r.doc_id] or "")


def test_different_texts_with_one_number_stay(spark):
    text = lambda seed: " ".join(sentences(seed, 3))
    rows = [(None, text(1), "a"), (None, text(2), "b"), (5, text(3), "c"), (5, text(4), "d"), (5, text(4), "d"), (3, text(4) + " x", "e"),
            (None, text(4), "f"), (8, None, "g"), (9, "", "h")]
    kept = near_dedup.without_similar(spark.createDataFrame(rows, "doc_id long, text string, other string"))
    assert kept.columns == ["doc_id", "text", "other"]
    assert sorted(kept.select(F.col("other")).toPandas()["other"]) == ["a", "b", "c", "e", "g", "h"]
