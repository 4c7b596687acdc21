"""Streaming jobs equal their batch results for any micro-batch split and
after a stop and restart."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from table_checks import assert_same_rows
from meridian.operators import climate
from meridian.sources import observations as obs_io
from meridian.sources.tables import read_table
from meridian.operators import links as L
from meridian.sources import pages as page_io
from meridian.streaming import climate as climate_stream
from meridian.streaming import links as link_stream


def _split(df, folder, parts, order):
    """Write a table as several files in arrival order, one file per slice."""
    ranked = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy(order)))
    for k in range(1, parts + 1):
        ranked.where(F.col("_slice") == k).drop("_slice").coalesce(1).write.parquet(f"{folder}/part-{k:03d}")


@pytest.fixture()
def obs(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.001", "weather_obs")


def test_station_means_stream_over_many_batches(spark, obs, tmp_dir):
    src = f"{tmp_dir}/feed"
    _split(obs, src, 4, "ingest_ts")
    out = f"{tmp_dir}/out"
    climate_stream.stream_station_means(spark, f"{src}/*", out, max_files_per_trigger=1)
    got = climate_stream.station_means_table(spark, out).collect()
    assert_same_rows(got, climate.station_means(obs).collect())


def test_stream_restart_does_not_repeat_rows(spark, obs, tmp_dir):
    src = f"{tmp_dir}/feed"
    out = f"{tmp_dir}/out"
    half, rest = obs.where(F.col("ingest_ts") < "2005-01-01"), obs.where(F.col("ingest_ts") >= "2005-01-01")
    half.write.parquet(f"{src}/a")
    climate_stream.stream_station_means(spark, f"{src}/*", out, by_year=True, max_files_per_trigger=1)
    rest.write.parquet(f"{src}/b")
    climate_stream.stream_station_means(spark, f"{src}/*", out, by_year=True, max_files_per_trigger=1)
    got = climate_stream.station_means_table(spark, out, by_year=True).collect()
    assert_same_rows(got, climate.station_year_means(obs).collect())


def test_rejects_stream_with_restart(spark, obs, tmp_dir):
    src, out = f"{tmp_dir}/feed", f"{tmp_dir}/out"
    obs.where(F.col("ingest_ts") < "2005-01-01").write.parquet(f"{src}/a")
    climate_stream.stream_observation_rejects(spark, f"{src}/*", out)
    obs.where(F.col("ingest_ts") >= "2005-01-01").write.parquet(f"{src}/b")
    got = climate_stream.stream_observation_rejects(spark, f"{src}/*", out).collect()
    assert_same_rows(got, obs_io.observation_rejects(obs).collect())


def test_link_stream_equals_batch(spark, data_root, tmp_dir):
    lines = read_table(spark, f"{data_root}/sf0.001", "page_lines")
    src, out = f"{tmp_dir}/dump", f"{tmp_dir}/out"
    lines.where("line_id % 2 = 0").write.parquet(f"{src}/a")
    link_stream.stream_page_links(spark, f"{src}/*", out)
    lines.where("line_id % 2 = 1").write.parquet(f"{src}/b")
    got = link_stream.stream_page_links(spark, f"{src}/*", out).collect()
    want = L.page_links(L.extract_hrefs(page_io.read_page_dump(lines))).collect()
    assert_same_rows(got, want)
