import random

import numpy as np

import corpus_pipeline
from meridian.llm import line_dedup


def _near(a, b):
    """At most one word added, left out or replaced."""
    if abs(len(a) - len(b)) > 1:
        return False
    k = 0
    while k < min(len(a), len(b)) and a[k] == b[k]:
        k += 1
    return a[k + 1:] == b[k + 1:] or a[k + 1:] == b[k:] or a[k:] == b[k + 1:]


def _expected(docs):
    seen, out = [], {}
    for doc_id, text in sorted(docs):
        kept, gone = [], 0
        for line in text.split("\n"):
            w = line.lower().split()
            if len(w) >= line_dedup.MIN_WORDS:
                drop = any(_near(w, x) for x in seen)
                seen.append(w)
                if drop:
                    gone += 1
                    continue
            kept.append(line)
        out[doc_id] = (gone, "\n".join(kept))
    return out


def _edited_lines():
    # Made-up lines with one or two random edits between them.
    rng = random.Random(3)
    vocabulary = [f"w{k}é" for k in range(40)]
    base = [[rng.choice(vocabulary) for _ in range(rng.choice([3, 5, 6, 9, 10, 11, 19, 20, 30]))] for _ in range(30)]
    docs = []
    for doc_id in range(60):
        lines = []
        for _ in range(4):
            line = list(rng.choice(base))
            for _ in range(rng.randrange(3)):
                at, kind = rng.randrange(len(line)), rng.randrange(3)
                line[at:at + (kind != 0)] = [] if kind == 1 else [rng.choice(vocabulary)]
                line = line or ["x"]
            lines.append(" ".join(line).upper() if rng.random() < 0.1 else "  ".join(line))
        docs.append((doc_id, "\n".join(lines)))
    # Upper-casing É is not undone by lower-casing A-Z, so keep to plain letters there.
    return [(i, t.replace("É", "é")) for i, t in docs]


def _check(spark, docs):
    found = line_dedup.remove_similar_lines(spark.createDataFrame(docs, "doc_id long, text string").repartition(5)).collect()
    assert {r.doc_id: (r.lines_removed, r.text) for r in found} == _expected(docs)


def test_matches_comparison_of_all_lines(spark):
    _check(spark, _edited_lines())


def test_first_copies_stay_when_marks_are_shared(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "MARK_BITS", 8)
    _check(spark, _edited_lines())


def test_odd_rows_and_clashing_columns(spark):
    rows = [(1, None, "a"), (2, "", "b"), (None, "one two three four five", "c"), (3, "one two three four five", "d"),
            (4, "short\nONE two three  four five", "e"), (5, "\n\n \n", "f")]
    df = spark.createDataFrame(rows, "doc_id long, text string, line string").withColumnRenamed("line", "doc")
    found = {r.doc: (r.text, r.lines_removed) for r in line_dedup.remove_similar_lines(df).collect()}
    assert found == {"a": (None, 0), "b": ("", 0), "c": ("one two three four five", 0), "d": ("", 1), "e": ("short", 1),
                     "f": ("\n\n \n", 0)}
    assert line_dedup.remove_similar_lines(df.limit(0)).count() == 0


def test_short_lines_outlive_a_repeated_one(spark):
    # Made-up documents that share one line.
    shared = "this line stands in every document"
    rows = [(1, shared), (2, f"a poem\n\n{shared}\nof short lines"), (3, f"{shared}\n短い行\n別の行"), (4, f" \n{shared}\n")]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars int")
    found = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    left = {1: shared, 2: "a poem\n\nof short lines", 3: "短い行\n別の行"}
    assert found == {i: (text, len(text)) for i, text in left.items()}


def test_a_rest_shared_by_many_lines_leaves_a_block_once():
    # Made-up lines: 1,000 that differ in their last word, and a copy of the first.
    count = 1_000
    line, gap, rest = np.arange(count + 1), np.full(count + 1, 4), np.full(count + 1, 7, np.uint64)
    whole = np.r_[np.arange(count), 0].astype(np.uint64)
    line, gap, rest = line_dedup._earliest(line, gap, rest, whole)
    assert [(0, 7)] == [(i, r) for i, g, r in zip(line, gap, rest) if g == 4]
    assert line[gap == line_dedup.BEATEN].tolist() == list(range(1, count))
