import numpy as np

from meridian.llm import language


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = language.ByteNetwork(["a", "b", "c"])
    windows, labels = rng.integers(0, 256, (3, 5), dtype=np.uint8), np.array([0, 2, 1])
    _, g = network.gradients(windows, labels)
    for name, weights in network.weights.items():
        at = np.unravel_index(np.argmax(np.abs(g[name])), weights.shape)
        kept = weights[at]
        loss = []
        for step in (0.01, -0.01):
            weights[at] = kept + step
            loss.append(network.gradients(windows, labels)[0])
        weights[at] = kept
        assert abs((loss[0] - loss[1]) / 0.02 - g[name][at]) < 0.05 * abs(g[name][at]) + 1e-4, name


def test_learns_languages_from_part_of_the_documents(spark):
    # Made-up languages of a few syllables each.
    rng = np.random.default_rng(1)
    parts = {"xx": ["ba", "ko", "ti"], "yy": ["é", "schu", "wen"], "zz": ["oo", "ll", "zig"]}
    rows = [(k, " ".join("".join(rng.choice(parts[lang], 3)) for _ in range(30)), lang)
            for k, lang in enumerate(rng.choice(list(parts), 300).tolist())]
    rows += [(900, None, "xx"), (901, "", None), (902, "12 34 !!", "yy"), (903, "bakoti", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language.train_language(docs)
    found = {r.doc_id: r for r in language.predict_language(docs, network).collect()}
    assert len(found) == len(rows)
    right = [found[i].lang_pred == lang for i, text, lang in rows[:300]]
    assert np.mean(right) > 0.97
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in found.values())
    empty = docs.limit(0)
    assert language.train_language(empty) is None
    assert language.predict_language(docs, None).filter("lang_pred <> 'und'").count() == 0
