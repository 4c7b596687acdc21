"""The patch classification jobs: load, orient, train, validate, save, predict.

Training keeps one stored copy of the usable training rows and derives every
view from it, so the raw table is read once however many forests are fitted.
Models, a manifest of their views and the validation metrics are written under
a model folder; a restarted training run skips models already saved.
Prediction loads the saved forests and trains nothing.
"""

from __future__ import annotations

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators import ensemble as E
from meridian.operators import patches as P
from meridian.session import scratch_dir, store_root
from meridian.sources import patches as patch_io
from meridian.sources import storage
from meridian.sources.tables import read_table, table_path

SEED = 20180415


def read_labeled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labeled_patches")


def read_unlabeled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "unlabeled_patches")


# ---------------------------------------------------------------- loading and views

def load_labeled_patches_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_dir(spark, "labeled-patches")
    return patch_io.load_labeled(read_labeled(spark, tables_dir), f"{out}/patches", f"{out}/quarantine")


def load_unlabeled_patches_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_dir(spark, "unlabeled-patches")
    return patch_io.load_unlabeled(read_unlabeled(spark, tables_dir), f"{out}/patches", f"{out}/quarantine")


def patch_rejects_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patch_io.patch_rejects(read_labeled(spark, tables_dir), read_unlabeled(spark, tables_dir))


def patch_planes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.split_planes(read_labeled(spark, tables_dir))


def patch_flip_lr_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.orient(read_labeled(spark, tables_dir), "flip_lr")


def patch_transpose_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.orient(read_labeled(spark, tables_dir), "transpose")


def patch_rot90_cw_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.orient(read_labeled(spark, tables_dir), "rot90_cw")


def patch_flip_ud_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.orient(read_labeled(spark, tables_dir), "flip_ud")


def training_rows(labeled: DataFrame) -> DataFrame:
    return patch_io.usable_labeled(labeled).where(F.col("subset") == "training").select("patch_id", "pixels", "label")


def validation_rows(labeled: DataFrame) -> DataFrame:
    return patch_io.usable_labeled(labeled).where(F.col("subset") == "validation").select("patch_id", "pixels", "label")


def augment_patches_dihedral_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.augment(training_rows(read_labeled(spark, tables_dir)), P.DIHEDRAL_VIEWS, key="view")


def augment_patches_reference_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.augment(training_rows(read_labeled(spark, tables_dir)), P.REFERENCE_VIEWS, key="model")


# ---------------------------------------------------------------- rule voters

def rule_vote_majority_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = E.majority_vote(E.rule_votes(validation_rows(read_labeled(spark, tables_dir))))
    return scored.select("patch_id", "label", "votes", "positives", "prediction")


def _rule_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.majority_vote(E.rule_votes(validation_rows(read_labeled(spark, tables_dir))))


def rule_vote_error_rates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.error_rates(_rule_scored(spark, tables_dir))


def rule_vote_confusion_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.confusion_counts(_rule_scored(spark, tables_dir))


# ---------------------------------------------------------------- forests

def train_patch_forest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One forest on the untransformed training rows, predicting validation rows."""
    labeled = read_labeled(spark, tables_dir)
    store = scratch_dir(spark, "single-forest")
    training_rows(labeled).write.mode("overwrite").parquet(f"{store}/training")
    model = E.train_forest(spark.read.parquet(f"{store}/training"), seed=SEED)
    scored = E.score([model], validation_rows(labeled))
    return scored.select("patch_id", "label", F.col("votes")[0].alias("prediction"))


def _model_path(model_dir: str, k: int) -> str:
    return f"{model_dir}/models/model-{k}"


def _manifest_path(model_dir: str, k: int) -> str:
    return f"{model_dir}/manifest/model-{k}.json"


def train_ensemble_job(labeled: DataFrame, model_dir: str, views: tuple[str, ...] = P.DIHEDRAL_VIEWS,
                       seed: int = SEED, parallelism: int = 4, **params) -> DataFrame:
    """Train one forest per view, save each with a manifest entry, validate all.

    Model k is saved under ``model_dir/models/model-k`` and then recorded in
    ``model_dir/manifest/model-k.json``; on restart, models with a manifest
    entry are loaded instead of trained.  Up to ``parallelism`` forests are
    fitted at once: each fit is a series of small Spark jobs, and submitting
    independent fits from several threads lets the scheduler interleave them.
    Returns, and writes to ``model_dir/metrics``, one row per model with error
    and confusion cells.
    """
    spark = labeled.sparkSession
    rows_path = f"{model_dir}/training-rows"
    if not storage.committed(spark, rows_path):
        training_rows(labeled).write.mode("overwrite").parquet(rows_path)
    train = spark.read.parquet(rows_path).cache()

    def fit(k: int, view: str) -> RandomForestClassificationModel:
        if storage.exists(spark, _manifest_path(model_dir, k)):
            return RandomForestClassificationModel.load(_model_path(model_dir, k))
        model = E.train_forest(P.orient(train, view), seed=seed + k, **params)
        model.write().overwrite().save(_model_path(model_dir, k))
        storage.write_text_file(spark, _manifest_path(model_dir, k), json.dumps(
            {"model": k, "view": view, "path": _model_path(model_dir, k), "seed": seed + k}) + "\n")
        return model

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            futures = [pool.submit(fit, k, view) for k, view in enumerate(views, start=1)]
            models = [f.result() for f in futures]
    finally:
        train.unpersist()

    # Stored, as both metrics read the votes and scoring is the costly part.
    votes_path = f"{model_dir}/validation-votes"
    E.score(models, validation_rows(labeled)).select("patch_id", "label", "votes").write.mode("overwrite").parquet(votes_path)
    scored = spark.read.parquet(votes_path)
    errors = E.error_rates(scored, include_majority=False)
    cells = E.confusion_counts(scored, include_majority=False).drop("rows")
    view_names = spark.createDataFrame([(k, v) for k, v in enumerate(views, start=1)], "model int, view string")
    metrics = (errors.join(cells, "model").join(F.broadcast(view_names), "model")
               .select("model", "view", "rows", "errors", "error", "error_scaled", "tp", "fn", "tn", "fp"))
    metrics.write.mode("overwrite").parquet(f"{model_dir}/metrics")
    return spark.read.parquet(f"{model_dir}/metrics")


def load_ensemble(spark: SparkSession, model_dir: str) -> list[RandomForestClassificationModel]:
    """Load the saved forests in model order from the manifest."""
    entries = []
    for name in storage.list_children(spark, f"{model_dir}/manifest"):
        if name.endswith(".json"):
            entries.append(json.loads(storage.read_text_file(spark, f"{model_dir}/manifest/{name}")))
    entries.sort(key=lambda e: e["model"])
    if not entries:
        raise FileNotFoundError(f"no saved models under {model_dir}")
    return [RandomForestClassificationModel.load(e["path"]) for e in entries]


def ensemble_dir(spark: SparkSession, tables_dir: str, views: tuple[str, ...] = P.DIHEDRAL_VIEWS) -> str:
    """Model folder for an input table, views and forest settings, keyed by their contents."""
    key = storage.fingerprint(spark, table_path(tables_dir, "labeled_patches"))
    settings = hashlib.sha256(json.dumps([views, SEED, E.FOREST_PARAMS], sort_keys=True).encode()).hexdigest()[:16]
    return f"{store_root(spark)}/ensembles/{key}-{settings}"


def trained_ensemble(spark: SparkSession, tables_dir: str,
                     views: tuple[str, ...] = P.DIHEDRAL_VIEWS) -> tuple[str, DataFrame]:
    """Train (or resume, or reuse) the ensemble for a labelled table."""
    model_dir = ensemble_dir(spark, tables_dir, views)
    if storage.committed(spark, f"{model_dir}/metrics") and all(
            storage.exists(spark, _manifest_path(model_dir, k)) for k in range(1, len(views) + 1)):
        return model_dir, spark.read.parquet(f"{model_dir}/metrics")
    return model_dir, train_ensemble_job(read_labeled(spark, tables_dir), model_dir, views)


def train_patch_ensemble_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trained_ensemble(spark, tables_dir, P.DIHEDRAL_VIEWS)[1]


def train_patch_ensemble_reference_views_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trained_ensemble(spark, tables_dir, P.REFERENCE_VIEWS)[1]


def score_validation_patches_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes of the saved forests on the validation rows; fails if none are saved."""
    models = load_ensemble(spark, ensemble_dir(spark, tables_dir))
    scored = E.majority_vote(E.score(models, validation_rows(read_labeled(spark, tables_dir))))
    return scored.select("patch_id", "label", "votes", "positives", "prediction")


def patch_view_agreement_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per validation patch, the votes of the saved forests and how many equal that of
    the first, which saw patches as they are; fails if no forests are saved."""
    models = load_ensemble(spark, ensemble_dir(spark, tables_dir))
    scored = E.score(models, validation_rows(read_labeled(spark, tables_dir)))
    same = F.filter("votes", lambda vote: vote == F.element_at("votes", 1))
    return scored.select("patch_id", "votes", F.size(same).alias("agreeing"))


def predict_job(unlabeled: DataFrame, model_dir: str, out_dir: str) -> DataFrame:
    """Vote on every usable test patch with the saved forests.

    Writes the quarantine, the (patch_id, positives, prediction) table and one
    text file with one 0/1 per line in patch_id order.  The text file is a
    single ordered file by definition, so its short lines are sorted in one task.
    """
    spark = unlabeled.sparkSession
    models = load_ensemble(spark, model_dir)
    usable = patch_io.load_unlabeled(unlabeled, f"{out_dir}/usable", f"{out_dir}/quarantine")
    scored = E.majority_vote(E.score(models, usable)).select("patch_id", "positives", "prediction")
    scored.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    predictions = spark.read.parquet(f"{out_dir}/predictions")
    (predictions.repartition(1).sortWithinPartitions("patch_id")
     .select(F.col("prediction").cast("string").alias("value"))
     .write.mode("overwrite").text(f"{out_dir}/labels"))
    return predictions


def predict_patch_labels_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of the test patches by the saved forests; fails if none are saved."""
    return predict_job(read_unlabeled(spark, tables_dir), ensemble_dir(spark, tables_dir), scratch_dir(spark, "predict"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (registered as ``labeled_patches`` and
# ``unlabeled_patches``) that state what each query returns.

_BAD_PIXEL_SQL = "list_bool_or(list_transform(pixels, lambda x: x IS NULL OR isnan(x)))"
_USABLE_SQL = f"len(pixels) = 3087 AND NOT {_BAD_PIXEL_SQL}"

USABLE_LABELED_PATCHES_SQL = f"""
SELECT patch_id, subset, pixels, label FROM labeled_patches WHERE {_USABLE_SQL} AND label IN (0, 1)
"""

USABLE_UNLABELED_PATCHES_SQL = f"SELECT patch_id, pixels FROM unlabeled_patches WHERE {_USABLE_SQL}"

PATCH_REJECTS_SQL = f"""
SELECT * FROM (
  SELECT 'labeled' AS source, patch_id,
         CASE WHEN pixels IS NULL OR len(pixels) <> 3087 THEN 'bad_length'
              WHEN {_BAD_PIXEL_SQL} THEN 'bad_pixel'
              WHEN label IS NULL OR label NOT IN (0, 1) THEN 'bad_label' END AS reason
  FROM labeled_patches
  UNION ALL
  SELECT 'unlabeled', patch_id,
         CASE WHEN pixels IS NULL OR len(pixels) <> 3087 THEN 'bad_length'
              WHEN {_BAD_PIXEL_SQL} THEN 'bad_pixel' END
  FROM unlabeled_patches)
WHERE reason IS NOT NULL
"""

PATCH_PLANES_SQL = """
SELECT patch_id, (k // 21)::INTEGER AS plane, (k % 21)::INTEGER AS row, pixels[k * 21 + 1 : k * 21 + 21] AS values
FROM labeled_patches CROSS JOIN range(0, 147) t(k) WHERE len(pixels) = 3087
"""


def view_sql(view: str) -> str:
    """DuckDB expression for ``pixels`` seen through a view of ``P.VIEWS``."""
    sr, sc = P.VIEWS[view]
    env = {"r": "((i % 441) // 21)", "c": "(i % 21)", "m": "20"}

    def affine(text: str) -> str:
        parts = [p.strip() for p in text.split("-")]
        return env[parts[0]] if len(parts) == 1 else f"({env[parts[0]]} - {env[parts[1]]})"

    return f"list_transform(range(0, 3087), lambda i: pixels[(i // 441) * 441 + {affine(sr)} * 21 + {affine(sc)} + 1])"


def oriented_patches_sql(view: str) -> str:
    return (f"SELECT patch_id, subset, {view_sql(view)} AS pixels, label "
            f"FROM labeled_patches WHERE len(pixels) = 3087")


def augmented_patches_sql(views: tuple[str, ...], key: str) -> str:
    training = f"({USABLE_LABELED_PATCHES_SQL}) WHERE subset = 'training'"
    parts = []
    for k, view in enumerate(views, start=1):
        tag = f"{k}::INTEGER" if key == "model" else f"'{view}'"
        parts.append(f"SELECT patch_id, {tag} AS {key}, {view_sql(view)} AS pixels, label FROM {training}")
    return "\nUNION ALL\n".join(parts)


def _rule_vote_sql(k: int) -> str:
    base = ((k - 1) % 7) * 441
    cells = " + ".join(f"pixels[{base + r * 21 + c + 1}]" for r in (9, 10, 11) for c in (9, 10, 11))
    return f"(49 * ({cells}) - list_sum(pixels[{base + 1} : {base + 441}]) > {441 * k})::INTEGER"


RULE_VOTE_MAJORITY_SQL = f"""
SELECT patch_id, label, votes, positives, (positives >= 4)::INTEGER AS prediction
FROM (SELECT patch_id, label, votes, list_sum(votes)::INTEGER AS positives
      FROM (SELECT patch_id, label, [{", ".join(_rule_vote_sql(k) for k in range(1, 9))}] AS votes
            FROM ({USABLE_LABELED_PATCHES_SQL}) WHERE subset = 'validation'))
"""

_RULE_PER_MODEL_SQL = f"""
SELECT model, label, prediction FROM (
  SELECT unnest(range(1, 9))::INTEGER AS model, label, unnest(votes) AS prediction FROM ({RULE_VOTE_MAJORITY_SQL})
  UNION ALL
  SELECT 0, label, prediction FROM ({RULE_VOTE_MAJORITY_SQL}))
"""

RULE_VOTE_ERROR_RATES_SQL = f"""
SELECT model, count(*) AS rows, count(*) FILTER (WHERE prediction <> label) AS errors,
       count(*) FILTER (WHERE prediction <> label)::DOUBLE / count(*) AS error,
       trunc(count(*) FILTER (WHERE prediction <> label)::DOUBLE / count(*) * 1e8)::BIGINT AS error_scaled
FROM ({_RULE_PER_MODEL_SQL}) GROUP BY model
"""

RULE_VOTE_CONFUSION_SQL = f"""
SELECT model, count(*) AS rows,
       count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
       count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
       count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
       count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp
FROM ({_RULE_PER_MODEL_SQL}) GROUP BY model
"""

FLIP_LR_PATCHES_SQL = oriented_patches_sql("flip_lr")
TRANSPOSED_PATCHES_SQL = oriented_patches_sql("transpose")
ROT90_CW_PATCHES_SQL = oriented_patches_sql("rot90_cw")
FLIP_UD_PATCHES_SQL = oriented_patches_sql("flip_ud")
DIHEDRAL_AUGMENTED_PATCHES_SQL = augmented_patches_sql(P.DIHEDRAL_VIEWS, "view")
REFERENCE_AUGMENTED_PATCHES_SQL = augmented_patches_sql(P.REFERENCE_VIEWS, "model")
