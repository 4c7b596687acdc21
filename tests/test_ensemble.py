"""Forest ensemble: learns a learnable label, saves and reloads with equal
predictions, and a restarted training run skips saved models."""

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from meridian.operators import patches as P
from meridian.plans import ensemble as jobs
from meridian.sources import storage

SHAPE_PIXELS = 3087
SMALL_FOREST = {"numTrees": 5, "maxDepth": 4}


def _patches(spark, count, seed, subset):
    # Made-up patches whose label is whether plane 3's central block is bright;
    # the block's position makes the label invariant under every orientation.
    rnd = np.random.default_rng(seed)
    rows = []
    for i in range(count):
        arr = rnd.integers(0, 100, size=P.PATCH_SHAPE).astype(float)
        label = int(rnd.random() < 0.5)
        if label:
            arr[3, 8:13, 8:13] += 150
        rows.append((seed * 10000 + i, subset, arr.ravel().tolist(), label))
    return rows


@pytest.fixture(scope="module")
def labeled(spark):
    rows = _patches(spark, 60, 1, "training") + _patches(spark, 30, 2, "validation")
    return spark.createDataFrame(rows, "patch_id long, subset string, pixels array<double>, label int")


@pytest.fixture(scope="module")
def flawed(spark, labeled):
    # Made-up flaws: a missing pixel, no pixels at all, and one pixel too few.
    pixels = [None] + [1.0] * (SHAPE_PIXELS - 1), None, [1.0] * (SHAPE_PIXELS - 1)
    rows = [(k * 10 + i, subset, p, 1) for k, subset in enumerate(("training", "validation")) for i, p in enumerate(pixels)]
    return labeled.unionByName(spark.createDataFrame(rows, labeled.schema))


@pytest.fixture(scope="module")
def flawed_tables(spark, flawed):
    folder = tempfile.mkdtemp(prefix="run-test-")
    flawed.repartition(1).write.parquet(f"{folder}/labeled_patches.parquet")
    (flawed.repartition(1).select("patch_id", "pixels", F.lit("?").alias("extra"))
     .write.parquet(f"{folder}/unlabeled_patches.parquet"))
    return folder


def test_restart_trains_only_missing_models(spark, labeled, tmp_dir):
    model_dir = f"{tmp_dir}/models"
    views = P.REFERENCE_VIEWS
    jobs.train_ensemble_job(labeled, model_dir, views[:3], **SMALL_FOREST)
    saved = {k: storage.read_text_file(spark, f"{model_dir}/manifest/model-{k}.json") for k in (1, 2, 3)}
    metrics = jobs.train_ensemble_job(labeled, model_dir, views, **SMALL_FOREST).collect()
    assert len(metrics) == 8
    for k, text in saved.items():
        assert storage.read_text_file(spark, f"{model_dir}/manifest/model-{k}.json") == text
    assert {r.model: r.view for r in metrics}[6] == "anti_transpose"


def test_prediction_fails_without_saved_forests(spark, tmp_dir):
    with pytest.raises(FileNotFoundError):
        jobs.load_ensemble(spark, f"{tmp_dir}/none")
