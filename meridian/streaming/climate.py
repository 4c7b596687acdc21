"""Streaming climate jobs: running station means and validation of arriving rows.

Readings arrive in any order and however late; there is no watermark, because
no reading may be dropped for lateness.  Aggregation state is the per-key sums
and counts, kept by Structured Streaming's state store in the checkpoint, so a
restart resumes without losing or repeating rows.  The published table is the
whole current result, stored per micro-batch (``complete`` output mode).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meridian.operators import climate
from meridian.sources import observations as obs_io
from meridian.sources.tables import WEATHER_OBS_SCHEMA
from meridian.streaming.common import (append_batch, read_batches, read_latest_version, read_stream,
                                       run_to_end, write_batch_version)

SUMS_SCHEMA = "station string, tmin_sum long, tmin_count long, tmax_sum long, tmax_count long"


def observation_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, source, WEATHER_OBS_SCHEMA, max_files_per_trigger)


def start_station_sums(stream: DataFrame, out_dir: str, by_year: bool = False) -> StreamingQuery:
    """Keep per-station (or per-station-year) TMIN/TMAX sums and counts as state."""
    keys = ("station", "year") if by_year else ("station",)
    readings = climate.counted_readings(stream, need_day=by_year, keep=keys)
    sums = climate.partial_sums(readings, keys)
    return (sums.writeStream.outputMode("complete")
            .option("checkpointLocation", f"{out_dir}/checkpoint")
            .foreachBatch(lambda df, batch_id: write_batch_version(df, f"{out_dir}/sums", batch_id))
            .trigger(availableNow=True)
            .start())


def station_means_table(spark: SparkSession, out_dir: str, by_year: bool = False) -> DataFrame:
    """The current means from the latest published sums."""
    schema = SUMS_SCHEMA + (", year int" if by_year else "")
    sums = read_latest_version(spark, f"{out_dir}/sums", schema)
    keys = ["station", F.col("year").cast("int").alias("year")] if by_year else ["station"]
    return climate.with_partial_means(sums).select(*keys, "mean_tmin", "mean_tmax")


def stream_station_means(spark: SparkSession, source: str, out_dir: str, by_year: bool = False,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over everything available and return the final means."""
    run_to_end(start_station_sums(observation_stream(spark, source, max_files_per_trigger), out_dir, by_year))
    return station_means_table(spark, out_dir, by_year)


# ---------------------------------------------------------------- validation stream

REJECT_SCHEMA = "station string, obs_day string, element string, value string, ingest_file string, reason string"


def _route(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    batch.persist()
    try:
        append_batch(obs_io.observation_rejects(batch), f"{out_dir}/quarantine", batch_id)
        append_batch(obs_io.typed_observations(batch).where("valid"), f"{out_dir}/observations", batch_id)
    finally:
        batch.unpersist()


def start_observation_validation(stream: DataFrame, out_dir: str) -> StreamingQuery:
    """Append bad rows (with reason) to a quarantine and good rows, typed, to
    the observations table."""
    return (stream.writeStream
            .option("checkpointLocation", f"{out_dir}/checkpoint")
            .foreachBatch(lambda df, batch_id: _route(df, batch_id, out_dir))
            .trigger(availableNow=True)
            .start())


def stream_observation_rejects(spark: SparkSession, source: str, out_dir: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    run_to_end(start_observation_validation(observation_stream(spark, source, max_files_per_trigger), out_dir))
    return read_batches(spark, f"{out_dir}/quarantine", REJECT_SCHEMA).select(
        "station", "obs_day", "element", "value", "ingest_file", "reason")
