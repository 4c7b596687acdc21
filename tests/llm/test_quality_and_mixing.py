import collections
import re

from pyspark.sql import functions as F

from meridian.llm import mixing, quality


def _measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(words, words[1:], words[2:]))
    times = collections.Counter(windows)
    repeated = {k + d for k, w in enumerate(windows) if times[w] > 1 for d in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_text_measures_match_a_plain_count(spark):
    texts = [None, "", " \n\t", "a b c", "a b c a b c", "x a b c y\na b c", "# * é\n# * é\n\n", "a a a a a", "one\x0btwo three"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r[0]: tuple(r)[1:] for r in quality.with_text_measures(df).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()}
    assert found == {k: _measures(t) for k, t in enumerate(texts)}


def test_mix_meets_its_targets(spark):
    # Made-up sources of very different sizes; one holds most rows and one is null.
    rows = [(k, "w " * (k % 9), "big" if k % 3 else None if k % 2 else f"s{k % 5}") for k in range(400)]
    documents, spans = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), blocks=200)
    taken = spans.groupBy("row").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    found = documents.join(taken, "row", "left").fillna(0, ["taken"]).collect()
    assert len(found) == len(rows)
    by_target = collections.defaultdict(int)
    for r in found:
        assert 0 <= r.taken <= 3 * r["size"]
        by_target[rows[r.doc_id][2], r.target] += r.taken
    assert all(abs(target - got) <= 1 for (_, target), got in by_target.items())
    assert abs(sum(by_target.values()) - sum(r["size"] for r in found)) <= len(by_target)
