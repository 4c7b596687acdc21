"""Image patches: flat pixel arrays of shape (planes, n, n), index z*n*n + r*n + c.

Every orientation is a permutation inside each plane.  It is applied to whole
Arrow batches with one gather, which moves NULL and NaN pixels like any other and
needs no shuffle; array expressions are interpreted pixel by pixel and take
several times as long.  ``VIEWS`` gives, for each orientation, which input
pixel lands at out[z, r, c], with m = n - 1.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

PATCH_SHAPE = (7, 21, 21)
# Patches gathered together inside a task.
BATCH_PATCHES = 500

# Each view as (source row, source column) in terms of r, c and m = n - 1.
VIEWS = {
    "identity": ("r", "c"),
    "flip_lr": ("r", "m - c"),
    "flip_ud": ("m - r", "c"),
    "transpose": ("c", "r"),
    "rot90_cw": ("m - c", "r"),
    "rot180": ("m - r", "m - c"),
    "rot90_ccw": ("c", "m - r"),
    "anti_transpose": ("m - c", "m - r"),
}

# Model order of the ensemble: one distinct view per model.
DIHEDRAL_VIEWS = ("identity", "flip_lr", "rot90_ccw", "flip_ud",
                  "anti_transpose", "transpose", "rot180", "rot90_cw")

# The classic eight-model composition of training views, in which model 6
# repeats the view of model 5 and model 8 repeats that of model 3.
REFERENCE_VIEWS = ("identity", "flip_lr", "rot90_ccw", "flip_ud",
                   "anti_transpose", "anti_transpose", "rot180", "rot90_ccw")


def pixel_count(shape: tuple[int, int, int] = PATCH_SHAPE) -> int:
    planes, rows, cols = shape
    return planes * rows * cols


def _check_square(shape: tuple[int, int, int]) -> None:
    if shape[1] != shape[2]:
        raise ValueError(f"orientations that swap axes need square planes, got {shape}")


def source_pixels(view: str, shape: tuple[int, int, int] = PATCH_SHAPE) -> np.ndarray:
    """For each output pixel, the flat index of the input pixel that ``view`` puts there."""
    _check_square(shape)
    if view not in VIEWS:
        raise ValueError(f"unknown view {view!r}; known: {sorted(VIEWS)}")
    z, r, c = np.indices(shape)
    place = {"r": r, "c": c, "m - r": shape[1] - 1 - r, "m - c": shape[1] - 1 - c}
    row, column = VIEWS[view]
    return np.ravel_multi_index((z, place[row], place[column]), shape).ravel()


def _gather(pixels: pa.ListArray, order: np.ndarray) -> pa.ListArray:
    """Every list of ``pixels``, all as long as ``order``, in that order."""
    starts = np.arange(len(pixels) + 1) * len(order)
    moved = pixels.flatten().take(pa.array((starts[:-1, None] + order).ravel()))
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), moved)


def _parts(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_PATCHES):
            yield batch.slice(start, BATCH_PATCHES)


def has_shape(shape: tuple[int, int, int] = PATCH_SHAPE) -> Column:
    return F.coalesce(F.size("pixels") == pixel_count(shape), F.lit(False))


def orient(patches: DataFrame, view: str, shape: tuple[int, int, int] = PATCH_SHAPE) -> DataFrame:
    """Rows with the full pixel count, pixels replaced by their ``view``; other
    columns copied.  NULL and NaN pixels move like any other."""
    order, at = source_pixels(view, shape), patches.columns.index("pixels")

    def turn(batches):
        for part in _parts(batches):
            yield part.set_column(at, "pixels", _gather(part.column(at), order))
    full = patches.where(has_shape(shape))
    return full if view == "identity" else full.mapInArrow(turn, full.schema)


def split_planes(patches: DataFrame, shape: tuple[int, int, int] = PATCH_SHAPE) -> DataFrame:
    """One row per (patch_id, plane, row) holding that row's pixels in column order."""
    planes, rows, cols = shape
    starts = F.sequence(F.lit(0), F.lit(planes * rows - 1))
    return (patches.where(has_shape(shape))
            .select("patch_id", F.posexplode(F.transform(starts, lambda k: F.slice("pixels", k * cols + 1, cols)))
                    .alias("k", "values"))
            .select("patch_id", F.floor(F.col("k") / rows).cast("int").alias("plane"),
                    (F.col("k") % rows).cast("int").alias("row"), "values"))


def augment(patches: DataFrame, views: tuple[str, ...] = DIHEDRAL_VIEWS,
            shape: tuple[int, int, int] = PATCH_SHAPE, key: str = "view") -> DataFrame:
    """One row per (patch, view), all made in one pass over the patches.
    ``key='model'`` numbers the views from 1 instead of naming them."""
    orders = [source_pixels(view, shape) for view in views]
    tags = [pa.scalar(k, pa.int32()) if key == "model" else pa.scalar(view) for k, view in enumerate(views, start=1)]
    full = patches.where(has_shape(shape)).select("patch_id", "pixels", *[c for c in patches.columns if c == "label"])
    patch_id, pixels, *label = full.schema.fields
    schema = StructType([patch_id, StructField(key, IntegerType() if key == "model" else StringType()), pixels, *label])

    def turn(batches):
        for part in _parts(batches):
            for tag, order in zip(tags, orders):
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.repeat(tag, part.num_rows), _gather(part.column(1), order), *part.columns[2:]],
                    names=schema.names)
    return full.mapInArrow(turn, schema)
