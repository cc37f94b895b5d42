"""Evaluate models on held-out hours and on synthetic networks with known faults."""

import math
import shutil
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gaugeworks.models import climate, drift, gap_filling, rain, temperature
from gaugeworks.operators.quantities import LEVEL_QUANTITIES
from gaugeworks.plans import catalog, inputs, learning
from tests.builders import (
    START,
    at,
    raw_row,
    records,
    rows,
    make_series_df,
    make_df,
    write_tables,
)
from tests.comparison import run_sql

READING_SCHEMA = (
    "station_code string, sensor_code string, quantity string, observed_at timestamp, "
    "base_value double"
)
PROFILE_SCHEMA = "station_code string, mean_temperature double, daily_range double"


@pytest.fixture(scope="module")
def archive(data_root) -> str:
    """Return the path of the smallest archive with enough samples to measure accuracy."""
    return str(data_root / "sf0.01")


def query_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(catalog.with_shared_ctes(sql), data_dir).to_pandas()


def test_rain_forecast_beats_base_rate(spark, archive):
    samples = query_to_pandas(
        """WITH hours AS (
               SELECT station_code, sensor_code, date_trunc('hour', observed_at) AS hour_start,
                      max(value) > 0 AS rained
               FROM rain_points GROUP BY ALL)
           SELECT * FROM hours QUALIFY hour_start - INTERVAL 1 HOUR
               = lag(hour_start) OVER (PARTITION BY station_code, sensor_code ORDER BY hour_start)
        """,
        archive,
    )
    train = samples[samples.hour_start < START]
    holdout = samples[samples.hour_start >= START]
    predictions = pd.DataFrame(records(learning.rain_next_hour(spark, archive)))
    assert len(predictions) == len(holdout) == len(predictions.merge(holdout))
    assert predictions.probability.between(0, 1).all()
    base_rate_error = ((train.rained.mean() - holdout.rained) ** 2).mean()
    assert (
        (predictions.probability - predictions.rained) ** 2
    ).mean() <= 0.5 * base_rate_error


def test_temperature_forecast_beats_persistence_baselines(spark, archive):
    holdout = query_to_pandas(
        """WITH hours AS (
               SELECT station_code, date_trunc('hour', observed_at) AS hour_start,
                      avg(base_value) AS mean
               FROM converted WHERE is_plausible AND quantity = 'temperature' GROUP BY ALL)
           SELECT h.*, a.mean AS latest, b.mean AS yesterday
           FROM hours h JOIN hours a USING (station_code) JOIN hours b USING (station_code)
           WHERE a.hour_start = h.hour_start - INTERVAL 3 HOUR
             AND b.hour_start = h.hour_start - INTERVAL 24 HOUR
             AND h.hour_start >= TIMESTAMP '2026-01-01 02:00'
        """,
        archive,
    )
    forecasts = pd.DataFrame(records(learning.temperature_forecast(spark, archive)))
    samples = forecasts.merge(holdout)
    assert len(forecasts) == len(holdout) == len(samples)
    assert (
        np.allclose(samples.actual, samples["mean"])
        and np.isfinite(samples.forecast).all()
    )
    mae = (
        samples[["forecast", "latest", "yesterday"]]
        .sub(samples.actual, axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast <= 0.8 * min(mae.latest, mae.yesterday)


def test_forecasts_do_not_leak_future_data(spark):
    noise = np.random.default_rng(6).random(400)

    def run_forecasts(future_offset: float):
        values = noise.round() * noise + future_offset * (np.arange(400) >= 350)
        points_df = make_series_df(
            spark, [(at(i - 300), value) for i, value in enumerate(values)]
        )
        rain_df = rain.rain_next_hour(points_df)
        temperature_df = temperature.temperature_forecast(
            points_df.withColumnRenamed("value", "base_value")
        )
        return (
            [
                p
                for hour, p in rows(rain_df, "hour_start", "probability")
                if hour <= at(50)
            ],
            [
                t
                for hour, t in rows(temperature_df, "hour_start", "forecast")
                if hour <= at(52)
            ],
        )

    for baseline, perturbed in zip(run_forecasts(0), run_forecasts(9)):
        assert len(baseline) == 51 and perturbed == pytest.approx(baseline, abs=1e-9)


def test_forecasts_work_without_history(spark):
    points_df = make_series_df(spark, [(at(hour), 3.0) for hour in range(25)])
    assert set(rows(rain.rain_next_hour(points_df), "probability")) == {(0.75,)}
    temperature_df = temperature.temperature_forecast(
        points_df.withColumnRenamed("value", "base_value")
    )
    assert rows(temperature_df, "forecast") == [(3.0,)]


def get_min_inertia(points: np.ndarray) -> float:
    rng = np.random.default_rng(7)
    min_inertia = math.inf
    for _ in range(300):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(15):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == k].mean(axis=0) for k in np.unique(labels)]
            )
        min_inertia = min(min_inertia, distances.min(axis=1).sum())
    return min_inertia


def test_climate_clusters_have_near_optimal_inertia(spark, archive):
    expected = query_to_pandas(
        """SELECT station_code, avg(mean) AS mean_temperature, avg(swing) AS daily_range
           FROM (SELECT station_code, observed_at::DATE, avg(base_value) AS mean,
                        max(base_value) - min(base_value) AS swing
                 FROM converted
                 WHERE is_plausible AND quantity = 'temperature' AND station_code IS NOT NULL
                 GROUP BY ALL HAVING count(*) >= 12)
           GROUP BY ALL
        """,
        archive,
    ).sort_values("station_code")
    actual = pd.DataFrame(records(learning.station_climate_clusters(spark, archive)))
    actual = actual.sort_values("station_code")
    assert np.allclose(actual[climate.FEATURES], expected[climate.FEATURES])

    features = actual[climate.FEATURES]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(actual.cluster).mean()
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == actual.cluster).all()
    assert distances.min(axis=1).sum() <= 1.1 * get_min_inertia(
        scaled_features.to_numpy()
    )


@pytest.mark.parametrize(
    ("temperatures", "clusters"), [([], 0), ([5, 5], 1), ([5, 5, 9, 20], 3)]
)
def test_small_inputs_get_one_cluster_per_distinct_profile(
    spark, temperatures, clusters
):
    profiles_df = make_df(
        spark, [(str(i), t, 8) for i, t in enumerate(temperatures)], PROFILE_SCHEMA
    )
    labels = rows(climate.climate_clusters(profiles_df, starts=2), "cluster")
    assert len(labels) == len(temperatures) and len(set(labels)) == clusters


def test_detects_drift_and_onset_without_mistaking_steps_or_weather_for_drift(spark):
    rng = np.random.default_rng(8)
    hours = np.arange(30 * 24)
    weather = 5 * np.sin(hours * np.pi / 12) + rng.normal(0, 0.2, len(hours)).cumsum()
    faults = {
        "rising": 0.2 * np.maximum(hours / 24 - 15, 0),
        "falling": -0.1 * np.maximum(hours / 24 - 8, 0),
        "moved": 3.0 * (hours >= 15 * 24),
    }
    codes = [*faults, *(f"sound {i}" for i in range(15))]
    readings = [
        (code, "02", "temperature", at(int(hour)), value)
        for station_offset, code in enumerate(codes)
        for hour, value in enumerate(
            weather
            + station_offset
            + faults.get(code, 0)
            + rng.normal(0, 0.4, len(hours))
        )
    ]
    positions = [(code, 4 + (7 * i % 18) / 20, -74.0) for i, code in enumerate(codes)]
    positions_df = make_df(
        spark, positions, "station_code string, latitude double, longitude double"
    )
    drift_df = drift.sensor_drift_detection(
        make_df(spark, readings, READING_SCHEMA), positions_df
    )
    falling, rising = records(
        drift_df.where("status = 'drifting'").orderBy("station_code")
    )
    other_statuses = rows(drift_df.where("status != 'drifting'"), "status")
    assert other_statuses == [("shifted",)] + [("steady",)] * 15
    for row, code, day, rate in [
        (falling, "falling", 8, -0.1),
        (rising, "rising", 15, 0.2),
    ]:
        assert row["station_code"] == code
        assert abs(row["drifting_since"] - at(24 * day).date()) <= timedelta(days=2)
        assert row["drift_per_day"] == pytest.approx(rate, rel=0.15)
        assert row["total_drift"] == pytest.approx(rate * (29.5 - day), rel=0.15)


def test_gap_filling_beats_daily_cycle_baseline_on_held_out_hours(spark, archive):
    key_cols = ["station_code", "sensor_code", "quantity"]
    readings_df = inputs.load_plausible(spark, archive, *LEVEL_QUANTITIES).dropna(
        subset=key_cols
    )
    half_day = F.floor(
        (F.unix_seconds("observed_at") - F.unix_seconds(F.lit(START))) / (12 * 3600)
    )
    is_held_out = (
        half_day == F.pmod(F.xxhash64("station_code", "sensor_code"), F.lit(12)) - 6
    )
    filled_df = gap_filling.neighbour_gap_filling(
        readings_df.where(~is_held_out), inputs.load_station_positions(spark, archive)
    )

    hour = F.date_trunc("hour", "observed_at").alias("hour_start")
    by_hour = readings_df.groupBy(*key_cols, hour, is_held_out.alias("hidden"))
    hourly = pd.DataFrame(records(by_hour.agg(F.avg("base_value").alias("truth"))))
    hour_of_day_keys = [*(hourly[name] for name in key_cols), hourly.hour_start.dt.hour]
    hourly["cycle"] = (
        hourly.truth.mask(hourly.hidden).groupby(hour_of_day_keys).transform("mean")
    )
    estimates = pd.DataFrame(records(filled_df))
    assert not estimates.duplicated([*key_cols, "hour_start"]).any()
    assert np.isfinite(estimates[["estimate", "uncertainty"]]).all(axis=None)

    samples = estimates.merge(hourly)
    assert samples.hidden.all() and len(samples) >= 0.9 * hourly.hidden.sum()
    abs_error = (samples.estimate - samples.truth).abs()
    assert 0.85 <= (abs_error <= 2 * samples.uncertainty).mean() <= 0.995
    for quantity in ("temperature", "humidity", "pressure"):
        mask = samples.quantity == quantity
        assert (
            abs_error[mask].mean()
            <= 0.7 * (samples.cycle - samples.truth)[mask].abs().mean()
        )


def test_fills_outages_of_any_length_and_sensor_without_false_gaps(spark, tmp_path):
    def make_temperature_row(code, time, **overrides):
        value = str(20 + time.hour / 4 + time.day % 5)
        sensor_info = {"sensor": "TEMPERATURA", "unit": "°C", "sensor_code": "02"}
        return (
            raw_row(time, value, station_code=code, station_name=None, **sensor_info)
            | overrides
        )

    outage_hours = range(24 * 10, 24 * 130)
    reported_hours = [*range(24 * 10), *range(24 * 130, 24 * 140)]
    raw = [
        make_temperature_row("7" if hour % 50 == 7 else "007", at(hour))
        for hour in reported_hours
    ]
    raw[100:106] = [row | {"observed_value": "-999"} for row in raw[100:106]]
    raw += [
        make_temperature_row("007", datetime(2000, 1, 1)),
        make_temperature_row("007", datetime(2036, 1, 1)),
    ]
    raw += [make_temperature_row("thin", at(hour)) for hour in (0, 1, 2, 7)]
    for code, days in {
        "gauge": [*range(50), *range(52, 60)],
        "near": range(60),
    }.items():
        raw += [
            raw_row(
                at(24 * day + 7), str(day % 7 * 3), station_code=code, station_name=code
            )
            for day in days
        ]
    filled_df = learning.neighbour_gap_filling(
        spark, write_tables(tmp_path, observations=raw)
    )
    by_station = dict(
        list(
            pd.DataFrame(records(filled_df.orderBy("hour_start"))).groupby(
                "station_code"
            )
        )
    )
    assert {code: list(group.hour_start) for code, group in by_station.items()} == {
        "007": list(map(at, outage_hours)),
        "thin": list(map(at, range(3, 7))),
        "gauge": [at(24 * 50 + 7), at(24 * 51 + 7)],
    }
    assert list(by_station["gauge"].estimate) == pytest.approx([3, 6], abs=0.2)
    assert (
        by_station["thin"].uncertainty.min() > by_station["007"].uncertainty.max() > 1
    )


def test_detects_drift_injected_into_archive_and_classifies_every_series(
    spark, data_root, tmp_path
):
    raw = pq.read_table(data_root / "sf0.1" / "observations.parquet").to_pandas()
    timestamps = pd.to_datetime(
        raw.observed_at, format="%Y %b %d %I:%M:%S %p", errors="coerce"
    )
    values = pd.to_numeric(raw.observed_value.str.replace(",", ""), errors="coerce")
    elapsed_days = ((timestamps - START) / timedelta(days=1)).clip(0, 30)
    drift_per_day = {"°C": 0.3, "hPa": -0.5, "m/s": 0.4}
    candidates = raw[raw.unit.isin(drift_per_day) & (raw.station_code.str.len() == 10)]
    n_days = timestamps.dt.date.groupby(
        [candidates.station_code, candidates.sensor_code]
    ).nunique()
    injected_keys = list(n_days[n_days >= 26].index[::12])
    # Inject synthetic drift into the selected series.
    drift_mask = pd.MultiIndex.from_frame(raw[["station_code", "sensor_code"]]).isin(
        injected_keys
    )
    drifted = (
        (values + elapsed_days * raw.unit.map(drift_per_day)).where(drift_mask).dropna()
    )
    raw.loc[drifted.index, "observed_value"] = drifted.astype(str)
    raw.to_parquet(tmp_path / "observations.parquet", row_group_size=50_000)
    shutil.copy(data_root / "sf0.1" / "sensor_specs.parquet", tmp_path)

    results = pd.DataFrame(
        records(learning.sensor_drift_detection(spark, str(tmp_path)))
    )
    all_series = query_to_pandas(
        """SELECT DISTINCT station_code, sensor_code, code
           FROM valid JOIN united_codes USING (station_code)
           WHERE sensor_code IS NOT NULL
        """,
        str(data_root / "sf0.1"),
    )
    status = results.set_index(["station_code", "sensor_code"]).status
    assert set(status.index) == set(zip(all_series.code, all_series.sensor_code))
    canonical_codes = dict(zip(all_series.station_code, all_series.code))
    is_injected = status.index.isin(
        [(canonical_codes[station], sensor) for station, sensor in injected_keys]
    )
    assert len(injected_keys) >= 8 and (status[is_injected] == "drifting").mean() >= 0.8
    assert (status[~is_injected] == "drifting").mean() <= 0.03
