"""Patch files: labelled (training/validation) and unlabelled (test) patches.

A row is usable when its pixel array has exactly planes × n × n elements, none
NULL or NaN, and, for labelled rows, the label is 0 or 1.  Unusable rows go to
a quarantine with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.operators.patches import PATCH_SHAPE, pixel_count


def reject_reason(labelled: bool, shape: tuple[int, int, int] = PATCH_SHAPE) -> Column:
    size = F.size("pixels")
    bad_pixel = F.exists("pixels", lambda x: x.isNull() | F.isnan(x))
    reason = (F.when(F.col("pixels").isNull() | (size != pixel_count(shape)), F.lit("bad_length"))
              .when(bad_pixel, F.lit("bad_pixel")))
    if labelled:
        reason = reason.when(F.col("label").isNull() | ~F.col("label").isin(0, 1), F.lit("bad_label"))
    return reason


def usable_labeled(patches: DataFrame, shape: tuple[int, int, int] = PATCH_SHAPE) -> DataFrame:
    return (patches.where(reject_reason(True, shape).isNull())
            .select("patch_id", "subset", "pixels", "label"))


def usable_unlabeled(patches: DataFrame, shape: tuple[int, int, int] = PATCH_SHAPE) -> DataFrame:
    return patches.where(reject_reason(False, shape).isNull()).select("patch_id", "pixels")


def patch_rejects(labeled: DataFrame | None, unlabeled: DataFrame | None,
                  shape: tuple[int, int, int] = PATCH_SHAPE) -> DataFrame:
    """(source, patch_id, reason) for every unusable row of either table."""
    parts = []
    if labeled is not None:
        parts.append(labeled.select(F.lit("labeled").alias("source"), "patch_id",
                                    reject_reason(True, shape).alias("reason")))
    if unlabeled is not None:
        parts.append(unlabeled.select(F.lit("unlabeled").alias("source"), "patch_id",
                                      reject_reason(False, shape).alias("reason")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("reason").isNotNull())


def load_labeled(patches: DataFrame, out_path: str, quarantine_path: str,
                 shape: tuple[int, int, int] = PATCH_SHAPE) -> DataFrame:
    usable_labeled(patches, shape).write.mode("overwrite").parquet(out_path)
    patch_rejects(patches, None, shape).write.mode("overwrite").parquet(quarantine_path)
    return patches.sparkSession.read.parquet(out_path)


def load_unlabeled(patches: DataFrame, out_path: str, quarantine_path: str,
                   shape: tuple[int, int, int] = PATCH_SHAPE) -> DataFrame:
    usable_unlabeled(patches, shape).write.mode("overwrite").parquet(out_path)
    patch_rejects(None, patches, shape).write.mode("overwrite").parquet(quarantine_path)
    return patches.sparkSession.read.parquet(out_path)


def numbered_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """(folder, line_no, n, value) of text files: ``line_no`` numbers the lines of a
    folder from 1 and ``n`` all lines from 0, in the order of file names and lines.

    Files are read in splits by many tasks.  Lines of a split have consecutive numbers,
    which are shifted by the lines of the splits before.
    """
    lines = spark.read.text(list(paths)).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("at"))
    splits = lines.groupBy("file", "start").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("lines")).withColumn(
        "folder", F.element_at(F.split("file", "/"), -2))

    def before(window) -> Column:
        return F.coalesce(F.sum("lines").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) - F.col("first")
    shifts = splits.select("file", "start", "folder", before(Window.orderBy("file", "start")).alias("_all"),
                           before(Window.partitionBy("folder").orderBy("file", "start")).alias("_own"))
    return lines.join(shifts, ["file", "start"]).select(
        "folder", (F.col("at") + F.col("_own") + 1).alias("line_no"), (F.col("at") + F.col("_all")).alias("n"), "value")


def _numbers(value: str = "value") -> Column:
    return F.transform(F.split(value, ","), lambda x: F.trim(x).try_cast("double"))


def read_patch_text(spark: SparkSession, path: str) -> DataFrame:
    """(patch_id, pixels, label) from text files with one patch a line: its pixels
    and then its label, separated by commas.

    ``patch_id`` numbers the lines from 0 in the order of file names and lines.
    What is not a number becomes NULL, as the label '?' of a test patch does.  The last
    field is the label however many there are, so a wrong number of pixels shows.
    """
    label = F.element_at("values", -1)
    return (numbered_lines(spark, path).select(F.col("n").alias("patch_id"), _numbers().alias("values"))
            .select("patch_id", F.slice("values", F.lit(1), F.size("values") - 1).alias("pixels"),
                    F.when(label == F.floor(label), label.cast("int")).alias("label")))


LABELED_FOLDERS = ("training", "validation")
TEST_FOLDER = "test"


def import_patch_files(spark: SparkSession, path: str, out_dir: str, shape: tuple[int, int, int] = PATCH_SHAPE) -> DataFrame:
    """Read the text files in the folders training, validation and test of ``path``.

    Returns (folder, line_no, pixels, label) of usable lines, label NULL for test ones;
    ``line_no`` counts unusable lines too.  A training or validation line needs exactly
    its pixels and a label of 0 or 1; a test line may have any fields after its pixels.
    Unusable lines go to ``out_dir/usable=false`` as (folder, line_no, reason, line).
    All lines are parsed once.
    """
    pixels = pixel_count(shape)
    labelled = F.col("folder").isin(*LABELED_FOLDERS)
    size, label = F.size("values"), F.col("fields_label")
    reason = (F.when(F.when(labelled, size != pixels + 1).otherwise(size < pixels), "bad_length")
              .when(F.exists("pixels", lambda x: x.isNull() | F.isnan(x)), "bad_pixel")
              .when(labelled & ~F.coalesce(label.isin(0, 1), F.lit(False)), "bad_label"))
    parsed = (numbered_lines(spark, *[f"{path.rstrip('/')}/{f}" for f in (*LABELED_FOLDERS, TEST_FOLDER)])
              .withColumn("values", _numbers())
              .withColumns({"pixels": F.slice("values", 1, pixels), "fields_label": F.element_at("values", -1)})
              .withColumn("reason", reason))
    bad = F.col("reason").isNotNull()
    (parsed.select("folder", "line_no", F.when(~bad, F.col("pixels")).alias("pixels"),
                   F.when(~bad & labelled, label.cast("int")).alias("label"), "reason",
                   F.when(bad, F.col("value")).alias("line"), (~bad).alias("usable"))
     .write.partitionBy("usable").parquet(out_dir))
    schema = "folder string, line_no long, pixels array<double>, label int, reason string, line string, usable boolean"
    return spark.read.schema(schema).parquet(out_dir).where("usable").select("folder", "line_no", "pixels", "label")
