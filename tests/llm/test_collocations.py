import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from meridian.llm import collocations as C


def plain(rows, least, top):
    counts, sizes = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        found = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang] += len(words)
            for n in (1, 2, 3):
                found.update(tuple(words[k:k + n]) for k in range(len(words) - n + 1))
    result = []
    for lang, found in counts.items():
        ranked = []
        for phrase, a in found.items():
            if len(phrase) < 2 or a < least:
                continue
            if len(phrase) == 2 and any(100 * b >= 50 * a for longer, b in found.items()
                                        if len(longer) == 3 and b >= least and phrase in (longer[:2], longer[1:])):
                continue
            score, _, l, r = min((10 ** 6 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k, found[phrase[:k]],
                                  found[phrase[k:]]) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), l, r))
        result += [(lang, k + 1, p.decode(), -a, l, r, sizes[lang], -s)
                   for k, (s, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(result)


def made_up_rows():
    pick = random.Random(5)
    vocabulary = [f"w{k}" for k in range(30)] + ["É", "the", "THE", "The", "x y", "-", "\x1f"]
    weights = [1 / (k + 1) for k in range(len(vocabulary))]
    rows = []
    for k in range(700):
        words = pick.choices(vocabulary, weights, k=pick.randrange(0, 60))
        text = "".join(w + pick.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n"]) for w in words)
        rows.append((pick.choice(["en", "en", "fr", None, "und", "", "a\tb c"]), text))
    # A third of all rows repeat one pair; a null text, an overlapping phrase and a very long text.
    rows += [("en", "hot pair hot pair")] * 350 + [("en", None), ("fr", "ha ha ha ha " * 9), ("de", "so it goes. On we go " * 900)]
    return rows


@pytest.mark.parametrize("shard_bytes", [3_000, 12_000_000])
def test_equals_plain_counting(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(C, "SHARD_BYTES", shard_bytes)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    found = C.collocations(docs, least=4, top=40).collect()
    assert sorted(map(tuple, found)) == plain(rows, 4, 40)


def test_transducer_gives_back_its_n_grams():
    pick = np.random.default_rng(1)
    names = pa.array([f"w{k}" for k in range(9)])
    grams = {tuple(int(x) for x in pick.integers(0, 9, pick.integers(1, 4))): int(pick.integers(1, 3)) for _ in range(300)}
    grams = {g[:n]: grams.get(g[:n], 0) for g in grams for n in range(1, len(g) + 1)}
    levels, places = [], {(): 0}
    for n in (1, 2, 3):
        own = sorted(g for g in grams if len(g) == n)
        levels.append((np.array([places[g[:-1]] for g in own]), np.array([g[-1] for g in own]), np.array([grams[g] for g in own])))
        places = {g: k for k, g in enumerate(own)}
    built = C.Transducer.build(names, levels)
    assert len(built.label) < len(grams)  # equal endings share a state
    assert all((a == b).all() for x, y in zip(built.levels(), levels) for a, b in zip(x, y))
    asked = list(grams) + [(8, 8, 8, 8)[:n] for n in (1, 2, 3)]
    path = lambda k: pa.array([f"w{g[k]}" if k < len(g) else None for g in asked], pa.string())
    assert built.compose([path(0), path(1), path(2)]).tolist() == [grams.get(g, 0) for g in asked]


def test_scores_do_not_overflow(spark):
    a, l, r = 10 ** 15 - 1, 10 ** 15, 10 ** 15 - 1
    row = spark.createDataFrame([(a, l, r)], "a long, l long, r long").select(C.cut_score("a", "l", "r")).first()
    assert row[0] == 10 ** 6 * a * a // (l * r)


@pytest.mark.parametrize("rows", [[], [("en", None)], [(None, " . ")], [("en", "one")], [("en", "a b c")]])
def test_nothing_frequent(spark, rows):
    assert C.collocations(spark.createDataFrame(rows, "lang string, text string")).count() == 0
