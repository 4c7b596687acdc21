"""Declared schemas of the raw input tables and a reader that enforces them.

Tables are read with the schema stated here, never inferred, so a feed that
drifts fails loudly at the scan instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WEATHER_OBS_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("obs_day", T.StringType()),
    T.StructField("element", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("m_flag", T.StringType()),
    T.StructField("q_flag", T.StringType()),
    T.StructField("s_flag", T.StringType()),
    T.StructField("obs_time", T.StringType()),
    T.StructField("ingest_file", T.StringType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

PAGE_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("dump_file", T.StringType()),
    T.StructField("line", T.StringType()),
])

GRAPH_SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("vertex", T.StringType()),
    T.StructField("links", T.ArrayType(T.StringType())),
    T.StructField("rank", T.DoubleType()),
])

LABELED_PATCHES_SCHEMA = T.StructType([
    T.StructField("patch_id", T.LongType()),
    T.StructField("subset", T.StringType()),
    T.StructField("pixels", T.ArrayType(T.DoubleType())),
    T.StructField("label", T.IntegerType()),
])

UNLABELED_PATCHES_SCHEMA = T.StructType([
    T.StructField("patch_id", T.LongType()),
    T.StructField("pixels", T.ArrayType(T.DoubleType())),
    T.StructField("extra", T.StringType()),
])

SCHEMAS = {
    "weather_obs": WEATHER_OBS_SCHEMA,
    "page_lines": PAGE_LINES_SCHEMA,
    "outlying_pages": PAGE_LINES_SCHEMA,
    "graph_snapshot": GRAPH_SNAPSHOT_SCHEMA,
    "labeled_patches": LABELED_PATCHES_SCHEMA,
    "unlabeled_patches": UNLABELED_PATCHES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table from a folder of Parquet tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
