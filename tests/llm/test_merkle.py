import hashlib
import zlib

import pytest

from meridian.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """The root and, for each leaf, its (before, after) at every level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(places):
            start = place - place % 8
            paths[leaf].append(("".join(nodes[start:place]), "".join(nodes[place + 1:start + 8])))
            places[leaf] = place // 8
        nodes = [sha("".join(nodes[k:k + 8])) for k in range(0, len(nodes), 8)]
    return nodes[0], paths


def plain_manifest(rows):
    """{(tree, key, digest): (subroot, root, proof, folded root)}."""
    names = sorted({r[0] for r in rows}, key=lambda t: (t is not None, (t or "").encode()))
    trees = {}
    for name in names:
        members = sorted((r for r in rows if r[0] == name), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        trees[name] = (members, *plain_tree([m[2] for m in members]))
    root, above = plain_tree([trees[name][1] for name in names])
    found = {}
    for name, upper in zip(names, above):
        members, subroot, paths = trees[name]
        for (_, key, digest, claimed), path in zip(members, paths):
            node = claimed or digest
            for before, after in path + upper:
                node = sha(before + node + after)
            found[name, key, digest] = subroot, root, sha("".join(a + b for a, b in path + upper)), node
    return found


@pytest.mark.parametrize("block_levels", [1, 2, 4])
def test_equals_a_plain_tree(spark, monkeypatch, block_levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", block_levels)
    rows = []
    for tree, size in ((None, 9), ("", 1), ("en", 603), ("é", 64), ("z", 65), *((f"t{k}", k) for k in range(2, 9))):
        for k in range(size):
            digest = sha(f"{tree} {k}")
            rows.append((tree, k // 2 * 3 if tree == "z" else k - 5, digest, sha("other") if k % 3 == 0 else None))
    rows.append(("é", None, sha("no key"), None))
    found = merkle.prove(spark.createDataFrame(rows, "tree string, key long, digest string, claimed string").repartition(5))
    wanted = sorted((str(key), digest, *rest) for (_, key, digest), rest in plain_manifest(rows).items())
    got = found.collect()
    assert sorted((str(r.key), r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root) for r in got) == wanted
    claimed = {r[2] for r in rows if r[3]}
    assert all(r.verified == (r.leaf not in claimed) for r in got)


def test_documents(spark, tmp_dir):
    # Made-up rows; ids 0 to 9 include some that the query checks in lower case.
    rows = [(k, t, None if k == 3 else "en", f"s{k}", None if t is None else len(t))
            for k, t in enumerate(["Aé", "b", None, "", "C", "D", "ÉX", "H", "I", "j"])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_dir}/documents.parquet")
    for r in merkle.manifest_query(spark, tmp_dir).collect():
        doc_id, text, lang, source, n_chars = rows[r.doc_id]
        fields = ["-" if x is None else f"{len(str(x).encode())}:{x}" for x in (doc_id, source, lang, n_chars, text)]
        assert r.leaf == sha("".join(fields))
        changed = zlib.crc32(str(doc_id).encode()) % 3 == 0 and text not in (None, "", "b", "j")
        assert r.verified == (not changed)


def test_empty_table(spark):
    assert merkle.prove(spark.createDataFrame([], "tree string, key long, digest string, claimed string")).count() == 0
