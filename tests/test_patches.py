"""Patch orientations, planes, quarantine and rule voters."""

import numpy as np
import pytest

from table_checks import assert_same_rows, duck_for
from meridian.operators import patches as P
from meridian.plans import ensemble as jobs
from meridian.sources import patches as patch_io

SMALL = (2, 3, 3)
PLANE0 = {
    "identity": [1, 2, 3, 4, 5, 6, 7, 8, 9],
    "flip_lr": [3, 2, 1, 6, 5, 4, 9, 8, 7],
    "flip_ud": [7, 8, 9, 4, 5, 6, 1, 2, 3],
    "transpose": [1, 4, 7, 2, 5, 8, 3, 6, 9],
    "rot90_cw": [7, 4, 1, 8, 5, 2, 9, 6, 3],
    "rot180": [9, 8, 7, 6, 5, 4, 3, 2, 1],
    "rot90_ccw": [3, 6, 9, 2, 5, 8, 1, 4, 7],
    "anti_transpose": [9, 6, 3, 8, 5, 2, 7, 4, 1],
}


@pytest.fixture()
def small(spark):
    return spark.createDataFrame([(1, [float(x) for x in range(1, 19)], 1)], "patch_id long, pixels array<double>, label int")


@pytest.mark.parametrize("view", sorted(PLANE0))
def test_views_on_small_shape(small, view):
    (row,) = P.orient(small, view, SMALL).collect()
    assert row.pixels[:9] == [float(x) for x in PLANE0[view]]
    # each plane is oriented from its own pixels
    assert row.pixels[9:] == [float(x + 9) for x in PLANE0[view]]


NUMPY_VIEWS = {
    "flip_lr": lambda a: a[:, :, ::-1],
    "flip_ud": lambda a: a[:, ::-1, :],
    "transpose": lambda a: a.transpose(0, 2, 1),
    "rot90_cw": lambda a: np.rot90(a, k=-1, axes=(1, 2)),
    "rot180": lambda a: a[:, ::-1, ::-1],
    "rot90_ccw": lambda a: np.rot90(a, k=1, axes=(1, 2)),
    "anti_transpose": lambda a: a[:, ::-1, ::-1].transpose(0, 2, 1),
}


@pytest.mark.parametrize("view", sorted(NUMPY_VIEWS))
def test_views_match_numpy_at_full_shape(spark, view):
    rnd = np.random.default_rng(3)
    arr = rnd.integers(0, 256, size=P.PATCH_SHAPE).astype(float)
    df = spark.createDataFrame([(1, arr.ravel().tolist())], "patch_id long, pixels array<double>")
    (row,) = P.orient(df, view).collect()
    assert row.pixels == NUMPY_VIEWS[view](arr).ravel().tolist()


def test_involutions_and_four_turns(spark, data_root):
    df = jobs.read_labeled(spark, f"{data_root}/sf0.001")
    base = {r.patch_id: r.pixels for r in P.orient(df, "identity").collect()}
    for view, times in (("flip_lr", 2), ("flip_ud", 2), ("transpose", 2), ("rot90_cw", 4)):
        out = df
        for _ in range(times):
            out = P.orient(out, view)
        got = {r.patch_id: r.pixels for r in out.collect()}
        assert got.keys() == base.keys()
        for k in base:
            assert np.array_equal(np.array(got[k], dtype=float), np.array(base[k], dtype=float), equal_nan=True)


def test_quarantine_reasons(spark):
    good = [1.0] * 3087
    rows = [(1, "training", good, 1), (2, "training", good[:441], 0), (3, "validation", good[:-1] + [float("nan")], 0),
            (4, "training", good[:-1] + [None], 1), (5, "training", good, 2), (6, "training", good, None),
            (7, "training", None, 1)]
    df = spark.createDataFrame(rows, "patch_id long, subset string, pixels array<double>, label int")
    got = {(r.patch_id, r.reason) for r in patch_io.patch_rejects(df, None).collect()}
    assert got == {(2, "bad_length"), (3, "bad_pixel"), (4, "bad_pixel"), (5, "bad_label"), (6, "bad_label"),
                   (7, "bad_length")}
    assert [r.patch_id for r in patch_io.usable_labeled(df).collect()] == [1]


def test_planes_concatenate_back(spark, data_root):
    df = jobs.read_labeled(spark, f"{data_root}/sf0.001")
    planes = P.split_planes(df).collect()
    by_patch = {}
    for r in sorted(planes, key=lambda r: (r.patch_id, r.plane, r.row)):
        by_patch.setdefault(r.patch_id, []).extend(r.values)
    for r in df.collect():
        if r.pixels is not None and len(r.pixels) == 3087:
            assert np.array_equal(np.array(by_patch[r.patch_id], dtype=float), np.array(r.pixels, dtype=float),
                                  equal_nan=True)


CASES = [
    ("load_labeled_patches", jobs.USABLE_LABELED_PATCHES_SQL),
    ("load_unlabeled_patches", jobs.USABLE_UNLABELED_PATCHES_SQL),
    ("patch_rejects", jobs.PATCH_REJECTS_SQL),
    ("patch_planes", jobs.PATCH_PLANES_SQL),
    ("patch_flip_lr", jobs.FLIP_LR_PATCHES_SQL),
    ("patch_transpose", jobs.TRANSPOSED_PATCHES_SQL),
    ("patch_rot90_cw", jobs.ROT90_CW_PATCHES_SQL),
    ("patch_flip_ud", jobs.FLIP_UD_PATCHES_SQL),
    ("augment_patches_dihedral", jobs.DIHEDRAL_AUGMENTED_PATCHES_SQL),
    ("augment_patches_reference", jobs.REFERENCE_AUGMENTED_PATCHES_SQL),
    ("rule_vote_majority", jobs.RULE_VOTE_MAJORITY_SQL),
    ("rule_vote_error_rates", jobs.RULE_VOTE_ERROR_RATES_SQL),
    ("rule_vote_confusion", jobs.RULE_VOTE_CONFUSION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql_on_odd_rows(spark, data_root, name, sql):
    d = f"{data_root}/odd"
    assert_same_rows(getattr(jobs, f"{name}_query")(spark, d).collect(), duck_for(d).sql(sql).fetchall())


def test_views_move_null_and_nan_pixels(spark):
    df = spark.createDataFrame([(1, [None, 2.0, float("nan"), 4.0]), (2, None), (3, [1.0])], "patch_id long, pixels array<double>")
    (row,) = P.orient(df, "flip_lr", (1, 2, 2)).collect()
    assert row.pixels[:2] == [2.0, None] and row.pixels[2] == 4.0 and np.isnan(row.pixels[3])


def test_patch_text_is_read_in_file_order_over_many_splits(spark, tmp_dir):
    # Made-up patches of four pixels in two files, each read in several splits.
    lines = [f"{k},{k + 0.5},2,3,{k % 2 if k % 5 else '?'}" for k in range(400)]
    for name, part in (("a", lines[:150]), ("b", lines[150:])):
        with open(f"{tmp_dir}/{name}.csv", "w") as file:
            file.write("\n".join(part) + "\n")
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        read = patch_io.read_patch_text(spark, tmp_dir)
        rows = sorted(read.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert [tuple(r) for r in rows] == [
        (k, [k, k + 0.5, 2.0, 3.0], k % 2 if k % 5 else None) for k in range(400)]


def test_files_with_a_wrong_number_of_fields(spark, tmp_dir):
    import os
    # Made-up patches of four pixels; some lines have a field too many or too few.
    folders = {
        "training": ["1,2,3,4,1", "1,2,3,1", "1,2,3,4,5,1", "1,2,,4,0", "1,2,NaN,4,0", "", "5,6,7,8,0", "1,2,3,4,2", "1,2,3,4,"],
        "validation": ["9,9,9,9,0.5", "0,0,0,0,0"],
        "test": ["1,2,3,4", "1,2,3,4,?", "1,2,3,4,?,x", "1,2,3", "x,2,3,4,?"] + [f"{k},0,0,0,?" for k in range(300)]}
    for folder, lines in folders.items():
        os.makedirs(f"{tmp_dir}/in/{folder}")
        for name, part in (("p-1", lines[:3]), ("p-2", lines[3:])):
            with open(f"{tmp_dir}/in/{folder}/{name}", "w") as file:
                file.writelines(line + "\n" for line in part)
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        rows = patch_io.import_patch_files(spark, f"{tmp_dir}/in", f"{tmp_dir}/out", (1, 2, 2)).collect()
        labeled = patch_io.read_patch_text(spark, f"{tmp_dir}/in/training").orderBy("patch_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    found = {(r.folder, r.line_no): (r.pixels, r.label) for r in rows}
    assert found == {
        ("training", 1): ([1, 2, 3, 4], 1), ("training", 7): ([5, 6, 7, 8], 0), ("validation", 2): ([0] * 4, 0),
        **{("test", k): ([1, 2, 3, 4], None) for k in (1, 2, 3)}, **{("test", k + 6): ([k, 0, 0, 0], None) for k in range(300)}}
    kept_out = spark.read.parquet(f"{tmp_dir}/out/usable=false")
    assert {(r.folder, r.line_no): (r.reason, r.line) for r in kept_out.where("folder = 'training'").collect()} == {
        ("training", k): (reason, folders["training"][k - 1]) for k, reason in
        {2: "bad_length", 3: "bad_length", 4: "bad_pixel", 5: "bad_pixel", 6: "bad_length", 8: "bad_label", 9: "bad_label"}.items()}
    assert [(len(r.pixels), r.label) for r in labeled[:3]] == [(4, 1), (3, 1), (5, 1)]
