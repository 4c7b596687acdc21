"""Climate operators: hand fixtures for each semantic decision, and every query
against its reference SQL on the small and the odd table sets."""

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, duck_for
from meridian.operators import climate
from meridian.plans import climate as jobs
from meridian.sources import observations as obs_io
from meridian.sources.tables import WEATHER_OBS_SCHEMA

# Made-up feed rows: station, day, element, value text, flags, time, file, arrival.
ROWS = [
    ("S1", "18880101", "TMAX", "100", None, None, "E", None, "f1", "2020-01-01 00:00:00"),
    ("S1", "18880102", "TMAX", "200", None, None, "E", None, "f1", "2020-01-01 00:00:01"),
    ("S1", "18880101", "TMIN", "-50", None, None, "E", None, "f1", "2020-01-01 00:00:02"),
    ("S1", "18890101", "TMAX", "60", None, None, "E", None, "f2", "2020-01-02 00:00:00"),
    ("S2", "18890101", "TMIN", "5", None, None, "E", None, "f2", "2020-01-02 00:00:01"),
    ("S3", "18890101", "PRCP", "7", None, None, "E", None, "f2", "2020-01-02 00:00:02"),
    # odd rows: bad values, bad days, other case, overflow, trailing space
    ("S1", "18890230", "TMAX", "999", None, None, "E", None, "f3", "2020-01-03 00:00:00"),
    ("S2", "1889-01-01", "TMIN", "12.5", None, None, "E", None, "f3", "2020-01-03 00:00:01"),
    ("S2", "18890101", "tmin", "40", None, None, "E", None, "f3", "2020-01-03 00:00:02"),
    ("S2", "18890101", "TMIN", "2147483648", None, None, "E", None, "f3", "2020-01-03 00:00:03"),
    ("S2", "18890101", "TMIN", "7 ", None, None, "E", None, "f3", "2020-01-03 00:00:04"),
    ("S4", "", "TMAX", "NaN", None, None, "E", None, "f3", "2020-01-03 00:00:05"),
]


@pytest.fixture()
def raw(spark):
    df = spark.createDataFrame([r[:9] + (r[9],) for r in ROWS],
                               "station string, obs_day string, element string, value string, m_flag string, "
                               "q_flag string, s_flag string, obs_time string, ingest_file string, ingest_ts string")
    return df.withColumn("ingest_ts", F.to_timestamp("ingest_ts"))


def test_station_means_hand(raw):
    got = {r.station: (r.mean_tmin, r.mean_tmax) for r in climate.station_means(raw).collect()}
    # S1's bad-day TMAX of 999 still counts: the day plays no part in station means.
    assert got == {"S1": (-50.0, (100 + 200 + 60 + 999) / 4), "S2": (5.0, None)}


def test_year_means_hand(raw):
    got = {(r.station, r.year): (r.mean_tmin, r.mean_tmax) for r in climate.station_year_means(raw).collect()}
    assert got == {("S1", 1888): (-50.0, 150.0), ("S1", 1889): (None, 60.0), ("S2", 1889): (5.0, None)}


def test_series_in_year_order(raw):
    (s1,) = [r for r in climate.station_yearly_series(raw).collect() if r.station == "S1"]
    assert [e.year for e in s1.series] == [1888, 1889]


def test_paired_fill(raw):
    got = {r.station: (r.mean_tmax, r.mean_tmin) for r in climate.paired_station_means(raw).collect()}
    assert got["S2"] == (0.0, 5.0)


def test_merge_of_any_split_equals_means(raw):
    whole = {r.station: (r.mean_tmin, r.mean_tmax) for r in climate.station_means(raw).collect()}
    for cut in ("f1", "f2"):
        a = climate.station_partials(raw.where(F.col("ingest_file") <= cut))
        b = climate.station_partials(raw.where(F.col("ingest_file") > cut))
        merged = {r.station: (r.mean_tmin, r.mean_tmax) for r in climate.merge_partials(a, b).collect()}
        assert merged == whole


def test_rejects_reasons(raw):
    reasons = sorted(r.reason for r in obs_io.observation_rejects(raw).collect())
    assert reasons == ["bad_day", "bad_day_and_value", "bad_day_and_value", "bad_value", "bad_value"]


def test_typed_keeps_every_row(raw):
    typed = obs_io.typed_observations(raw)
    assert typed.count() == raw.count()
    assert typed.where("valid").count() == 7


def test_merge_job_restart_merges_each_file_once(spark, raw, tmp_dir):
    state = f"{tmp_dir}/state"
    jobs.merge_station_partials_job(raw.where(F.col("ingest_file") == "f1"), state, years_per_batch=1)
    # A rerun over the whole feed must merge only the files not yet merged.
    again = jobs.merge_station_partials_job(raw, state, years_per_batch=1)
    again = jobs.merge_station_partials_job(raw, state, years_per_batch=1)
    got = {r.station: (r.mean_tmin, r.mean_tmax) for r in again.collect()}
    want = {r.station: (r.mean_tmin, r.mean_tmax) for r in climate.station_means(raw).collect()}
    assert got == want


def test_feed_csv_round_trip(spark, raw, tmp_dir):
    obs_io.write_observation_feed(raw, f"{tmp_dir}/feed")
    back = obs_io.read_observation_feed(spark, f"{tmp_dir}/feed")
    cols = ["station", "obs_day", "element", "value"]
    assert sorted(tuple(r) for r in back.select(cols).fillna("").collect()) == \
        sorted(tuple(r) for r in raw.select(cols).fillna("").collect())


def test_approx_stations_within_tolerance(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = {r.year: r.stations for r in jobs.approx_stations_per_year_query(spark, d).collect()}
    want = dict(duck_for(d).sql(jobs.EXACT_STATIONS_PER_YEAR_SQL).fetchall())
    assert got.keys() == want.keys()
    for y in want:
        assert abs(got[y] - want[y]) <= 0.05 * want[y]


CASES = [
    ("station_monthly_anomalies", jobs.STATION_MONTHLY_ANOMALIES_SQL),
    ("current_readings", jobs.CURRENT_READINGS_SQL),
    ("load_observations", jobs.TYPED_OBSERVATIONS_SQL),
    ("observation_rejects", jobs.OBSERVATION_REJECTS_SQL),
    ("station_means", jobs.STATION_MEANS_SQL),
    ("element_means", jobs.ELEMENT_MEANS_SQL),
    ("paired_station_means", jobs.PAIRED_STATION_MEANS_SQL),
    ("station_year_means", jobs.STATION_YEAR_MEANS_SQL),
    ("station_yearly_series", jobs.STATION_YEARLY_SERIES_SQL),
    ("batch_station_partials", jobs.BATCH_STATION_PARTIALS_SQL),
    ("merge_station_partials", jobs.MERGED_STATION_PARTIALS_SQL),
    ("station_year_coverage", jobs.STATION_YEAR_COVERAGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, data_root, folder, name, sql):
    d = f"{data_root}/{folder}"
    got = getattr(jobs, f"{name}_query")(spark, d).collect()
    assert_same_rows(got, duck_for(d).sql(sql).fetchall())


def test_declared_schema_is_used(spark, data_root):
    raw = jobs.read_raw(spark, f"{data_root}/sf0.001")
    assert raw.schema == WEATHER_OBS_SCHEMA


def test_pair_means_outer_match(raw):
    got = {r.station: (r.mean_tmax, r.mean_tmin) for r in climate.pair_means(climate.element_means(raw)).collect()}
    assert got == {"S1": ((100 + 200 + 60 + 999) / 4, -50.0), "S2": (0.0, 5.0)}


def test_cluster_by_station_orders_years(raw):
    clustered = climate.cluster_by_station(climate.station_year_means(raw))
    rows = clustered.rdd.glom().collect()
    for part in rows:
        keys = [(r.station, r.year) for r in part]
        assert keys == sorted(keys)


def test_coverage_hand(raw):
    got = {(r.station, r.year): (r.tmin_days, r.tmax_days, r.both_days) for r in
           climate.station_year_coverage(raw).collect()}
    assert got == {("S1", 1888): (1, 2, 1), ("S1", 1889): (0, 1, 0), ("S2", 1889): (1, 0, 0)}


def test_feed_reader_keeps_short_and_long_lines(spark, tmp_dir):
    import os
    # Made-up feed files: a full line, a short line and a line with extra fields, in two folders.
    os.makedirs(f"{tmp_dir}/a")
    os.makedirs(f"{tmp_dir}/b")
    with open(f"{tmp_dir}/a/feed-1.csv", "w") as fh:
        fh.write("S1,18880101,TMAX,100,,,E,0700\nS1,18880102,TMIN,-5\n")
    with open(f"{tmp_dir}/b/feed-2.csv", "w") as fh:
        fh.write("S2,18890101,TMAX,60,,,E,0800,extra,fields\n")
    raw = obs_io.read_observation_feed(spark, f"{tmp_dir}/a", f"{tmp_dir}/b")
    rows = sorted((r.station, r.obs_day, r.element, r.value, r.obs_time, r.ingest_file.rsplit("/", 1)[-1])
                  for r in raw.collect())
    assert rows == [("S1", "18880101", "TMAX", "100", "0700", "feed-1.csv"),
                    ("S1", "18880102", "TMIN", "-5", None, "feed-1.csv"),
                    ("S2", "18890101", "TMAX", "60", "0800", "feed-2.csv")]
    got = {r.station: (r.mean_tmin, r.mean_tmax) for r in climate.station_means(raw).collect()}
    assert got == {"S1": (-5.0, 100.0), "S2": (None, 60.0)}


def test_latest_correction_wins_in_any_order_and_split(spark, tmp_dir):
    # Made-up corrections: a late rejected one, a tie, a repeat, a reading without a time.
    day = [("1", "5", None, "0700"), ("2", "6", None, "0700"), ("3", "7", "X", "0700"), ("4", "x", None, "0700"),
           ("1", "1", None, None), ("1", "3", None, None), ("1", "3", None, None), ("0", "9", None, None)]
    rows = [("S", "20000101", "TMAX", value, None, q, None, time, "f", f"2020-01-01 00:00:0{second}")
            for second, value, q, time in day]
    schema = ", ".join(f"{f.name} string" for f in WEATHER_OBS_SCHEMA)
    part = lambda some: spark.createDataFrame(some, schema).withColumn("ingest_ts", F.to_timestamp("ingest_ts"))
    whole = jobs.current_readings_job(part(rows[::-1]), f"{tmp_dir}/whole")
    assert {(r.obs_time, r.value) for r in whole.collect()} == {("0700", 6), (None, 3)}
    for k in (1, 4, 6):
        late = jobs.current_readings_job(part(rows[k:]), f"{tmp_dir}/late-{k}")
        merged = jobs.current_readings_job(part(rows[:k]), f"{tmp_dir}/merged-{k}", known=late)
        assert sorted(map(str, merged.collect())) == sorted(map(str, whole.collect()))


def test_a_month_seen_in_one_year_has_no_anomaly(raw):
    got = {(r.station, r.year, r.month): (r.tmin_anomaly, r.tmax_anomaly) for r in climate.monthly_anomalies(raw).collect()}
    assert got == {("S1", 1888, 1): (0.0, 150 - 120), ("S1", 1889, 1): (None, 60 - 120), ("S2", 1889, 1): (0.0, None)}
