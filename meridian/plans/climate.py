"""Climate jobs: read the feed, aggregate, publish reports and stored tables.

Each ``*_job`` takes its input and output locations as arguments.  Each
``*_query`` function takes a session and a folder of Parquet tables and
returns the job's result as a DataFrame; jobs that publish files write them
under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.parsing import parse_int_text
from meridian.operators import climate
from meridian.session import scratch_dir
from meridian.sources import observations as obs_io
from meridian.sources import reports, storage
from meridian.sources.tables import read_table


def read_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_obs")


# ---------------------------------------------------------------- observation load

def load_observations_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed observations, with the typed table and quarantine written out."""
    out = scratch_dir(spark, "observations")
    obs_io.load_observations(read_raw(spark, tables_dir), f"{out}/observations", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/observations")


def observation_rejects_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return obs_io.observation_rejects(read_raw(spark, tables_dir))


def current_readings_job(raw: DataFrame, table_path: str, known: DataFrame | None = None) -> DataFrame:
    """Write the readings in force to a new table.  ``known`` is the table of an earlier
    run; ``raw`` then needs only the rows that have come since, in any order."""
    readings = climate.accepted_readings(raw)
    if known is not None:
        readings = readings.unionByName(known)
    climate.latest_readings(readings).write.parquet(table_path)
    return raw.sparkSession.read.parquet(table_path)


def current_readings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_readings_job(read_raw(spark, tables_dir), f"{scratch_dir(spark, 'current-readings')}/table")


# ---------------------------------------------------------------- station means

def station_means_job(raw: DataFrame, report_path: str, table_path: str | None = None) -> DataFrame:
    """Station means from every feed file: ``station⇥mean_tmin, mean_tmax`` lines."""
    means = climate.station_means(raw)
    if table_path:
        means.write.mode("overwrite").parquet(table_path)
        means = raw.sparkSession.read.parquet(table_path)
    reports.write_report(means, report_path, "station", ["mean_tmin", "mean_tmax"])
    return means


def station_means_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_dir(spark, "station-means")
    return station_means_job(read_raw(spark, tables_dir), f"{out}/report", f"{out}/table")


def station_monthly_anomalies_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.monthly_anomalies(read_raw(spark, tables_dir))


def element_means_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.element_means(read_raw(spark, tables_dir))


def paired_station_means_job(raw: DataFrame, report_path: str, table_path: str) -> DataFrame:
    """``station⇥mean_tmax,mean_tmin`` lines, a missing side written as 0.0."""
    paired = climate.paired_station_means(raw)
    paired.write.mode("overwrite").parquet(table_path)
    paired = raw.sparkSession.read.parquet(table_path)
    reports.write_lines(reports.keyed_lines(paired, "station", ["mean_tmax", "mean_tmin"], value_sep=","),
                        report_path)
    return paired


def paired_station_means_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_dir(spark, "paired-means")
    return paired_station_means_job(read_raw(spark, tables_dir), f"{out}/report", f"{out}/table")


def station_year_means_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.station_year_means(read_raw(spark, tables_dir))


# ---------------------------------------------------------------- yearly series

def series_lines(series: DataFrame) -> DataFrame:
    """``station⇥year:mean_tmin,mean_tmax; year:…`` with years ascending."""
    def entry(e):
        return F.concat(e["year"].cast("string"), F.lit(":"),
                        reports.number_text(e["mean_tmin"]), F.lit(","), reports.number_text(e["mean_tmax"]))
    return series.select(F.concat_ws("\t", "station", F.array_join(F.transform("series", entry), "; "))
                         .alias("value"))


def station_yearly_series_job(raw: DataFrame, report_path: str, table_path: str) -> DataFrame:
    """The yearly-series job.

    Station-year means are computed with map-side partial aggregation, then
    the (much smaller) station-year rows are hash-partitioned by station and
    sorted by (station, year) — the secondary sort — so each station's years
    arrive together and in order.  The series is collected from that clustered
    input without a second shuffle.
    """
    year_means = climate.cluster_by_station(climate.station_year_means(raw))
    series = climate.station_series(year_means)
    series.write.mode("overwrite").parquet(table_path)
    series = raw.sparkSession.read.parquet(table_path)
    reports.write_lines(series_lines(series), report_path)
    return series


def station_yearly_series_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_dir(spark, "yearly-series")
    return station_yearly_series_job(read_raw(spark, tables_dir), f"{out}/report", f"{out}/table")


# ---------------------------------------------------------------- partials

def batch_station_partials_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.batch_station_partials(read_raw(spark, tables_dir))


_PARTIALS_SCHEMA = "station string, tmin_sum long, tmin_count long, tmax_sum long, tmax_count long"
_STAGED_SCHEMA = _PARTIALS_SCHEMA + ", batch int"
_FILES_SCHEMA = "ingest_file string, batch int"


def _file_station_partials(raw: DataFrame) -> DataFrame:
    """One map-side-combined pass over the feed: per (ingest_file, station) the
    TMIN/TMAX partials and the earliest arrival time of any of its rows."""
    value = parse_int_text("value")
    counted = value.isNotNull() & F.col("element").isin(*climate.TEMPERATURE_ELEMENTS)
    tmin = F.when(counted & (F.col("element") == "TMIN"), value)
    tmax = F.when(counted & (F.col("element") == "TMAX"), value)
    return raw.groupBy("ingest_file", "station").agg(
        F.coalesce(F.sum(tmin), F.lit(0)).cast("long").alias("tmin_sum"),
        F.count(tmin).alias("tmin_count"),
        F.coalesce(F.sum(tmax), F.lit(0)).cast("long").alias("tmax_sum"),
        F.count(tmax).alias("tmax_count"),
        F.min("ingest_ts").alias("first_ts"))


def _file_batches(file_partials: DataFrame, years_per_batch: int) -> DataFrame:
    """Each ingest file with its batch: files are merged in batches of
    ``years_per_batch`` years of their earliest arrival; the stored result does
    not depend on how files are grouped."""
    return (file_partials.groupBy("ingest_file").agg(F.min("first_ts").alias("first_ts"))
            .select("ingest_file",
                    F.floor(F.year("first_ts") / F.lit(years_per_batch)).cast("int").alias("batch")))


def merge_station_partials_job(raw: DataFrame, state_dir: str, years_per_batch: int = 10) -> DataFrame:
    """Keep a stored per-station partials table current, merging each feed file once.

    Version N of the state is ``state_dir/v=N/partials`` (the whole stored
    table) plus ``state_dir/ledger/v=N`` (the files merged by that version
    alone, so the ledger is append-only and never rewritten).  A version counts
    only when both committed, so a restart resumes from the last whole version
    and never merges a file twice.

    Rows of files that the ledger lists are left out first.  The rest is reduced
    map-side to per-(file, station) partials, which are staged per (batch,
    station), so each merge step reads a table the size of the station list, not
    the feed.
    """
    spark = raw.sparkSession
    version = _latest_merge_version(spark, state_dir)
    if version is None:
        stored = None
        version = 0
    else:
        ledger = [f"{state_dir}/ledger/{storage.version_name(v)}" for v in range(1, version + 1)]
        merged_files = spark.read.schema(_FILES_SCHEMA).parquet(*ledger)
        raw = raw.join(merged_files.select("ingest_file"), "ingest_file", "left_anti")
        stored = spark.read.schema(_PARTIALS_SCHEMA).parquet(f"{state_dir}/{storage.version_name(version)}/partials")

    staged_path = f"{state_dir}/staged-after-{storage.version_name(version)}"
    _file_station_partials(raw).write.mode("overwrite").parquet(f"{staged_path}/file-partials")
    file_partials = spark.read.parquet(f"{staged_path}/file-partials")
    _file_batches(file_partials, years_per_batch).write.mode("overwrite").parquet(f"{staged_path}/files")
    staged_files = spark.read.schema(_FILES_SCHEMA).parquet(f"{staged_path}/files")
    (file_partials.where((F.col("tmin_count") + F.col("tmax_count")) > 0)
     .join(staged_files, "ingest_file")
     .groupBy("batch", "station").agg(*[F.sum(c).cast("long").alias(c) for c in climate.PARTIAL_COLUMNS])
     .write.mode("overwrite").partitionBy("batch").parquet(f"{staged_path}/partials"))
    staged = spark.read.schema(_STAGED_SCHEMA).parquet(f"{staged_path}/partials")
    batches = [r["batch"] for r in staged_files.select("batch").distinct().orderBy("batch").collect()]

    for batch in batches:
        batch_partials = staged.where(F.col("batch") == batch).drop("batch")
        merged = (climate.merge_partials(stored, batch_partials) if stored is not None
                  else climate.merge_partials(batch_partials))
        version += 1
        name = storage.version_name(version)
        staged_files.where(F.col("batch") == batch).write.mode("overwrite").parquet(f"{state_dir}/ledger/{name}")
        merged.select("station", *climate.PARTIAL_COLUMNS).write.mode("overwrite").parquet(
            f"{state_dir}/{name}/partials")
        stored = spark.read.schema(_PARTIALS_SCHEMA).parquet(f"{state_dir}/{name}/partials")

    if stored is None:
        stored = spark.createDataFrame([], _PARTIALS_SCHEMA)
    return climate.with_partial_means(stored)


def _latest_merge_version(spark: SparkSession, state_dir: str) -> int | None:
    """Highest version whose partials and every ledger entry up to it committed."""
    latest = storage.latest_version(spark, state_dir, "partials")
    while latest is not None and latest > 0:
        if all(storage.committed(spark, f"{state_dir}/ledger/{storage.version_name(v)}")
               for v in range(1, latest + 1)):
            return latest
        latest -= 1
    return None


def merge_station_partials_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_station_partials_job(read_raw(spark, tables_dir), scratch_dir(spark, "station-partials"))


def station_year_coverage_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.station_year_coverage(read_raw(spark, tables_dir))


def approx_stations_per_year_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.stations_per_year(read_raw(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw table (registered as ``weather_obs``) that
# state what each query returns; the tests compare the Spark jobs with them.

_VALUE_SQL = "CASE WHEN regexp_full_match(value, '-?[0-9]+') THEN TRY_CAST(value AS INTEGER) END"
_DAY_SQL = ("CASE WHEN regexp_full_match(obs_day, '[0-9]{8}') "
            "THEN TRY_CAST(try_strptime(obs_day, '%Y%m%d') AS DATE) END")

TYPED_OBSERVATIONS_SQL = f"""
SELECT station, {_DAY_SQL} AS obs_date, element, {_VALUE_SQL} AS value, obs_time, ingest_ts,
       ({_DAY_SQL}) IS NOT NULL AND ({_VALUE_SQL}) IS NOT NULL AS valid
FROM weather_obs
"""

OBSERVATION_REJECTS_SQL = f"""
SELECT station, obs_day, element, value, ingest_file,
       CASE WHEN ({_DAY_SQL}) IS NULL AND ({_VALUE_SQL}) IS NULL THEN 'bad_day_and_value'
            WHEN ({_DAY_SQL}) IS NULL THEN 'bad_day' ELSE 'bad_value' END AS reason
FROM weather_obs
WHERE ({_DAY_SQL}) IS NULL OR ({_VALUE_SQL}) IS NULL
"""

_TEMPS_SQL = f"""
SELECT station, element, {_VALUE_SQL} AS v, ingest_file FROM weather_obs
WHERE element IN ('TMIN', 'TMAX') AND ({_VALUE_SQL}) IS NOT NULL
"""

STATION_MEANS_SQL = f"""
SELECT station, avg(v) FILTER (WHERE element = 'TMIN') AS mean_tmin,
       avg(v) FILTER (WHERE element = 'TMAX') AS mean_tmax
FROM ({_TEMPS_SQL}) GROUP BY station
"""

ELEMENT_MEANS_SQL = f"""
SELECT station, element, sum(v)::BIGINT AS total, count(*) AS readings, sum(v)::DOUBLE / count(*) AS mean
FROM (SELECT station, element, {_VALUE_SQL} AS v FROM weather_obs WHERE ({_VALUE_SQL}) IS NOT NULL)
GROUP BY station, element
"""

PAIRED_STATION_MEANS_SQL = f"""
SELECT station, coalesce(avg(v) FILTER (WHERE element = 'TMAX'), 0.0) AS mean_tmax,
       coalesce(avg(v) FILTER (WHERE element = 'TMIN'), 0.0) AS mean_tmin
FROM ({_TEMPS_SQL}) GROUP BY station
"""

_YEAR_TEMPS_SQL = f"""
SELECT station, element, {_VALUE_SQL} AS v, year({_DAY_SQL})::INTEGER AS year FROM weather_obs
WHERE element IN ('TMIN', 'TMAX') AND ({_VALUE_SQL}) IS NOT NULL AND ({_DAY_SQL}) IS NOT NULL
"""

STATION_YEAR_MEANS_SQL = f"""
SELECT station, year, avg(v) FILTER (WHERE element = 'TMIN') AS mean_tmin,
       avg(v) FILTER (WHERE element = 'TMAX') AS mean_tmax
FROM ({_YEAR_TEMPS_SQL}) GROUP BY station, year
"""

STATION_YEARLY_SERIES_SQL = f"""
SELECT station, list(struct_pack(year := year, mean_tmin := mean_tmin, mean_tmax := mean_tmax)
                     ORDER BY year) AS series
FROM ({STATION_YEAR_MEANS_SQL}) GROUP BY station
"""

_PARTIAL_SUMS_SQL = """
coalesce(sum(v) FILTER (WHERE element = 'TMIN'), 0)::BIGINT AS tmin_sum,
count(v) FILTER (WHERE element = 'TMIN') AS tmin_count,
coalesce(sum(v) FILTER (WHERE element = 'TMAX'), 0)::BIGINT AS tmax_sum,
count(v) FILTER (WHERE element = 'TMAX') AS tmax_count
"""

BATCH_STATION_PARTIALS_SQL = f"""
SELECT ingest_file, station, {_PARTIAL_SUMS_SQL}
FROM ({_TEMPS_SQL}) GROUP BY ingest_file, station
"""

MERGED_STATION_PARTIALS_SQL = f"""
SELECT station, tmin_sum, tmin_count, tmax_sum, tmax_count,
       CASE WHEN tmin_count > 0 THEN tmin_sum::DOUBLE / tmin_count END AS mean_tmin,
       CASE WHEN tmax_count > 0 THEN tmax_sum::DOUBLE / tmax_count END AS mean_tmax
FROM (SELECT station, {_PARTIAL_SUMS_SQL} FROM ({_TEMPS_SQL}) GROUP BY station)
"""

EXACT_STATIONS_PER_YEAR_SQL = f"""
SELECT year({_DAY_SQL})::INTEGER AS year, count(DISTINCT station)::DOUBLE AS stations
FROM weather_obs WHERE ({_VALUE_SQL}) IS NOT NULL AND ({_DAY_SQL}) IS NOT NULL
GROUP BY 1
"""

STATION_YEAR_COVERAGE_SQL = f"""
SELECT station, year, sum(has_tmin)::BIGINT AS tmin_days, sum(has_tmax)::BIGINT AS tmax_days,
       count(*) FILTER (WHERE has_tmin = 1 AND has_tmax = 1) AS both_days,
       count(*) FILTER (WHERE has_tmin = 1 AND has_tmax = 1)::DOUBLE
         / CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 366 ELSE 365 END AS coverage
FROM (SELECT station, year, obs_day, max((element = 'TMIN')::INTEGER) AS has_tmin,
             max((element = 'TMAX')::INTEGER) AS has_tmax
      FROM (SELECT *, year({_DAY_SQL})::INTEGER AS year FROM weather_obs
            WHERE element IN ('TMIN', 'TMAX') AND ({_VALUE_SQL}) IS NOT NULL AND ({_DAY_SQL}) IS NOT NULL)
      GROUP BY station, year, obs_day)
GROUP BY station, year
"""

STATION_MONTHLY_ANOMALIES_SQL = f"""
WITH temps AS (
  SELECT station, year(day)::INTEGER AS year, month(day)::INTEGER AS month, v,
         CASE WHEN element = 'TMIN' THEN v END AS tmin, CASE WHEN element = 'TMAX' THEN v END AS tmax
  FROM (SELECT station, element, {_VALUE_SQL} AS v, {_DAY_SQL} AS day FROM weather_obs WHERE element IN ('TMIN', 'TMAX'))
  WHERE v IS NOT NULL AND day IS NOT NULL),
normals AS (SELECT station, month, avg(tmin) AS tmin, avg(tmax) AS tmax FROM temps GROUP BY station, month),
months AS (SELECT station, year, month, avg(tmin) AS tmin, avg(tmax) AS tmax FROM temps GROUP BY station, year, month)
SELECT station, year, month, m.tmin AS mean_tmin, m.tmax AS mean_tmax,
       m.tmin - n.tmin AS tmin_anomaly, m.tmax - n.tmax AS tmax_anomaly
FROM months m JOIN normals n USING (station, month)
"""

CURRENT_READINGS_SQL = f"""
SELECT station, obs_date, element, obs_time, value, ingest_ts
FROM (SELECT station, {_DAY_SQL} AS obs_date, element, obs_time, {_VALUE_SQL} AS value, ingest_ts
      FROM weather_obs WHERE q_flag IS NULL)
WHERE obs_date IS NOT NULL AND value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station, obs_date, element, obs_time ORDER BY ingest_ts DESC, value DESC) = 1
"""
