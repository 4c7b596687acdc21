"""Station readings: raw feed files in, typed observations and a quarantine out.

A feed line is ``station,yyyyMMdd,element,value,m_flag,q_flag,s_flag,obs_time``
with no header.  Raw tables keep every field as text, so a bad reading never
fails a task; ``typed_observations`` decides what parses and
``observation_rejects`` lists what did not, with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meridian.functions.parsing import parse_day_text, parse_int_text

FEED_LINE_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("obs_day", T.StringType()),
    T.StructField("element", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("m_flag", T.StringType()),
    T.StructField("q_flag", T.StringType()),
    T.StructField("s_flag", T.StringType()),
    T.StructField("obs_time", T.StringType()),
])


def read_observation_feed(spark: SparkSession, *paths: str) -> DataFrame:
    """Read headerless feed CSV files or folders into the raw observation layout.

    PERMISSIVE mode keeps lines with fewer or more fields; missing trailing
    fields become NULL and extra ones are ignored.  ``ingest_file`` is the
    file the line came in and ``ingest_ts`` that file's modification time.
    """
    raw = (spark.read.schema(FEED_LINE_SCHEMA)
           .option("header", "false").option("mode", "PERMISSIVE")
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .csv(list(paths)))
    return raw.select(
        *FEED_LINE_SCHEMA.fieldNames(),
        F.col("_metadata.file_path").alias("ingest_file"),
        F.col("_metadata.file_modification_time").alias("ingest_ts"),
    )


def write_observation_feed(raw: DataFrame, path: str) -> None:
    """Write raw readings as headerless feed CSV (the inverse of the reader)."""
    (raw.select(*FEED_LINE_SCHEMA.fieldNames())
     .write.mode("overwrite").option("header", "false").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def typed_observations(raw: DataFrame) -> DataFrame:
    """One typed row per raw row, row count unchanged.

    ``obs_date`` and ``value`` are NULL where the text does not parse;
    ``valid`` is true when both parse.  Station, element and obs_time are
    copied exactly, flags play no part.
    """
    return (raw
            .withColumn("obs_date", parse_day_text("obs_day"))
            .withColumn("value_int", parse_int_text("value"))
            .select("station", "obs_date", "element",
                    F.col("value_int").alias("value"), "obs_time", "ingest_ts",
                    (F.col("obs_date").isNotNull() & F.col("value_int").isNotNull()).alias("valid")))


def reject_reason() -> Column:
    bad_day = parse_day_text("obs_day").isNull()
    bad_value = parse_int_text("value").isNull()
    return (F.when(bad_day & bad_value, F.lit("bad_day_and_value"))
            .when(bad_day, F.lit("bad_day"))
            .when(bad_value, F.lit("bad_value")))


def observation_rejects(raw: DataFrame) -> DataFrame:
    """Raw rows whose day or value does not parse, with the reason; repeats kept."""
    return (raw.withColumn("reason", reject_reason())
            .where(F.col("reason").isNotNull())
            .select("station", "obs_day", "element", "value", "ingest_file", "reason"))


def load_observations(raw: DataFrame, observations_path: str | None = None,
                      quarantine_path: str | None = None) -> DataFrame:
    """The observation load: typed rows, optionally written with their quarantine.

    The typed table and the quarantine are written by one scan of the raw
    input each; the raw table is columnar, so each scan reads only the
    columns it needs.
    """
    typed = typed_observations(raw)
    if observations_path:
        typed.write.mode("overwrite").parquet(observations_path)
    if quarantine_path:
        observation_rejects(raw).write.mode("overwrite").parquet(quarantine_path)
    return typed
