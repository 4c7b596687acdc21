"""Temperature statistics per station and per station-year.

Readings count when their element is exactly one of the requested names
(case-sensitive, untrimmed) and their value text parses as an int32.  Every
aggregate here is a single ``groupBy`` whose partial (map-side) aggregation
shrinks the data before the one shuffle, so a station holding a third of all
rows costs one partial row per task, not a hot reducer.

Means are always a sum over a count of the group's own readings, never a mean
of means, and sums are 64-bit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.functions.parsing import parse_day_text, parse_int_text

TEMPERATURE_ELEMENTS = ("TMIN", "TMAX")


def counted_readings(raw: DataFrame, elements: tuple[str, ...] | None = TEMPERATURE_ELEMENTS,
                     need_day: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Readings that count: parsable value, element among ``elements`` (all when None).

    With ``need_day`` the day must parse too, and ``year`` is added.  ``keep``
    names further input columns to carry along.
    """
    cols = [F.col("station"), F.col("element"), parse_int_text("value").alias("value")]
    if need_day:
        cols.append(F.year(parse_day_text("obs_day")).alias("year"))
    cols += [F.col(c) for c in keep if c not in ("station", "element", "value", "year")]
    df = raw.select(*cols).where(F.col("value").isNotNull())
    if elements is not None:
        df = df.where(F.col("element").isin(*elements))
    if need_day:
        df = df.where(F.col("year").isNotNull())
    return df


def _when_element(element: str, value: Column | None = None) -> Column:
    return F.when(F.col("element") == element, value if value is not None else F.col("value"))


def _mean_columns() -> list[Column]:
    return [F.avg(_when_element("TMIN")).alias("mean_tmin"),
            F.avg(_when_element("TMAX")).alias("mean_tmax")]


def station_means(raw: DataFrame) -> DataFrame:
    """Mean TMIN and mean TMAX per station; a missing element gives NULL."""
    return counted_readings(raw).groupBy("station").agg(*_mean_columns())


def element_means(raw: DataFrame) -> DataFrame:
    """Sum, count and mean per (station, element) for every element present."""
    return (counted_readings(raw, elements=None)
            .groupBy("station", "element")
            .agg(F.sum("value").alias("total"), F.count("value").alias("readings"))
            .withColumn("mean", F.col("total") / F.col("readings")))


def pair_means(element_means_df: DataFrame, fill: float = 0.0) -> DataFrame:
    """Mean TMAX beside mean TMIN per station, a missing side set to ``fill``.

    Pairing the two element rows of a station is an outer match on station;
    since ``element_means_df`` is keyed by (station, element) it is done as one
    keyed aggregation instead of a two-sided join, so it costs one shuffle.
    """
    temps = element_means_df.where(F.col("element").isin(*TEMPERATURE_ELEMENTS))
    return (temps.groupBy("station")
            .agg(F.max(_when_element("TMAX", F.col("mean"))).alias("mean_tmax"),
                 F.max(_when_element("TMIN", F.col("mean"))).alias("mean_tmin"))
            .select("station",
                    F.coalesce("mean_tmax", F.lit(float(fill))).alias("mean_tmax"),
                    F.coalesce("mean_tmin", F.lit(float(fill))).alias("mean_tmin")))


def paired_station_means(raw: DataFrame, fill: float = 0.0) -> DataFrame:
    """Per station, mean TMAX then mean TMIN, a missing side filled with ``fill``.

    Same result as ``pair_means(element_means(raw))`` but straight from the
    readings, so the whole job is one shuffle.
    """
    return station_means(raw).select(
        "station",
        F.coalesce("mean_tmax", F.lit(float(fill))).alias("mean_tmax"),
        F.coalesce("mean_tmin", F.lit(float(fill))).alias("mean_tmin"))


def station_year_means(raw: DataFrame) -> DataFrame:
    """Mean TMIN and TMAX per station and calendar year (day must parse)."""
    return (counted_readings(raw, need_day=True)
            .groupBy("station", "year").agg(*_mean_columns()))


def cluster_by_station(df: DataFrame, order: tuple[str, ...] = ("station", "year")) -> DataFrame:
    """Secondary sort: rows of a station in one partition, ordered by ``order``."""
    return df.repartition("station").sortWithinPartitions(*order)


def station_series(year_means: DataFrame) -> DataFrame:
    """One row per station with its yearly means as an array in year order.

    The per-station list is bounded by the number of years, however many
    readings the station has, because it is built from station-year means.
    """
    return (year_means.groupBy("station")
            .agg(F.sort_array(F.collect_list(F.struct(
                F.col("year").cast("int").alias("year"), "mean_tmin", "mean_tmax"))).alias("series")))


def station_yearly_series(raw: DataFrame) -> DataFrame:
    return station_series(station_year_means(raw))


def partial_sums(readings: DataFrame, by: tuple[str, ...] = ("station",)) -> DataFrame:
    """TMIN/TMAX sums and counts per ``by`` group of counted readings (0 and 0 when absent)."""
    return readings.groupBy(*by).agg(
        F.coalesce(F.sum(_when_element("TMIN")), F.lit(0)).cast("long").alias("tmin_sum"),
        F.count(_when_element("TMIN")).alias("tmin_count"),
        F.coalesce(F.sum(_when_element("TMAX")), F.lit(0)).cast("long").alias("tmax_sum"),
        F.count(_when_element("TMAX")).alias("tmax_count"))


def station_partials(raw: DataFrame, by: tuple[str, ...] = ("station",)) -> DataFrame:
    """Mergeable TMIN/TMAX sums and counts per ``by`` group of raw readings."""
    return partial_sums(counted_readings(raw, keep=by), by)


def batch_station_partials(raw: DataFrame) -> DataFrame:
    """Partials per (ingest_file, station): each feed file reduced on its own."""
    return station_partials(raw, by=("ingest_file", "station"))


PARTIAL_COLUMNS = ("tmin_sum", "tmin_count", "tmax_sum", "tmax_count")


def merge_partials(*partials: DataFrame) -> DataFrame:
    """Add partial tables per station and divide once, giving exact weighted means."""
    if not partials:
        raise ValueError("merge_partials needs at least one partial table")
    union = partials[0].select("station", *PARTIAL_COLUMNS)
    for p in partials[1:]:
        union = union.unionByName(p.select("station", *PARTIAL_COLUMNS))
    return with_partial_means(union.groupBy("station").agg(
        *[F.sum(c).cast("long").alias(c) for c in PARTIAL_COLUMNS]))


def with_partial_means(partials: DataFrame) -> DataFrame:
    return (partials
            .withColumn("mean_tmin", F.try_divide(F.col("tmin_sum").cast("double"), F.col("tmin_count")))
            .withColumn("mean_tmax", F.try_divide(F.col("tmax_sum").cast("double"), F.col("tmax_count"))))


def station_year_coverage(raw: DataFrame) -> DataFrame:
    """Per station and year: days with a counted TMIN, with a counted TMAX, with
    both, and the share of the year's days that have both.

    Readings are first reduced to one row per (station, day) — a key spread
    over many days even for the busiest station — and then counted per year.
    """
    per_day = (counted_readings(raw, need_day=True, keep=("obs_day",))
               .groupBy("station", "year", "obs_day")
               .agg(F.max((F.col("element") == "TMIN").cast("int")).alias("has_tmin"),
                    F.max((F.col("element") == "TMAX").cast("int")).alias("has_tmax")))
    days_in_year = F.when(((F.col("year") % 4 == 0) & (F.col("year") % 100 != 0)) | (F.col("year") % 400 == 0),
                          F.lit(366)).otherwise(F.lit(365))
    return (per_day.groupBy("station", "year")
            .agg(F.sum("has_tmin").cast("long").alias("tmin_days"),
                 F.sum("has_tmax").cast("long").alias("tmax_days"),
                 F.count_if((F.col("has_tmin") == 1) & (F.col("has_tmax") == 1)).alias("both_days"))
            .select("station", F.col("year").cast("int").alias("year"), "tmin_days", "tmax_days", "both_days",
                    (F.col("both_days") / days_in_year).alias("coverage")))


def monthly_anomalies(raw: DataFrame) -> DataFrame:
    """Mean TMIN and TMAX per station and month, and how far they lie from the normal
    of that calendar month, the mean of the station's readings in it over all years.

    The feed is read once: normals add up the sums and counts of the months, of which
    a station has one for each year.
    """
    readings = counted_readings(raw, need_day=True, keep=("obs_day",)).withColumn("month", F.substring("obs_day", 5, 2).cast("int"))
    months = partial_sums(readings, by=("station", "year", "month"))
    all_years = Window.partitionBy("station", "month")

    def mean(element: str) -> Column:
        return F.try_divide(F.col(f"{element}_sum").cast("double"), F.col(f"{element}_count"))

    def normal(element: str) -> Column:
        return F.try_divide(F.sum(f"{element}_sum").over(all_years).cast("double"), F.sum(f"{element}_count").over(all_years))
    return months.select(
        "station", F.col("year").cast("int").alias("year"), "month", mean("tmin").alias("mean_tmin"), mean("tmax").alias("mean_tmax"),
        (mean("tmin") - normal("tmin")).alias("tmin_anomaly"), (mean("tmax") - normal("tmax")).alias("tmax_anomaly"))


READING_KEY = ("station", "obs_date", "element", "obs_time")


def accepted_readings(raw: DataFrame) -> DataFrame:
    """Typed readings whose day and value parse and that failed no quality check."""
    return (raw.where(F.col("q_flag").isNull())
            .select("station", parse_day_text("obs_day").alias("obs_date"), "element", "obs_time",
                    parse_int_text("value").alias("value"), "ingest_ts")
            .where(F.col("obs_date").isNotNull() & F.col("value").isNotNull()))


def latest_readings(readings: DataFrame) -> DataFrame:
    """One row for each reading: the value that arrived last, the highest of several
    that arrived at once.  Taking the latest of earlier results and new rows gives
    the same table as taking it of all rows."""
    return (readings.groupBy(*READING_KEY).agg(F.max(F.struct("ingest_ts", "value")).alias("last"))
            .select(*READING_KEY, "last.value", "last.ingest_ts"))


def stations_per_year(raw: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate number of distinct reporting stations per year.

    HyperLogLog++ sketches are merged map-side, so the shuffle carries one
    small sketch per (task, year) instead of the station ids.
    """
    return (counted_readings(raw, elements=None, need_day=True)
            .groupBy("year")
            .agg(F.approx_count_distinct("station", rsd=relative_error).cast("double").alias("stations"))
            .select(F.col("year").cast("int").alias("year"), "stations"))
