"""Test the models against brute-force results, synthetic ground truth and held-out data."""

import math
import random
import statistics
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from roadmetrics.functions.labels import LEVELS
from roadmetrics.models import (
    block_fits,
    forecast,
    imputation,
    jam_onset,
    network,
    profiles,
)
from roadmetrics.models.block_effects import adjusted_block_index
from roadmetrics.models.sensor_faults import detect_sensor_faults
from roadmetrics.models.speed_limits import block_speed_limits
from roadmetrics.sources.tables import load_readings
from roadmetrics.sql import WITH_DETAIL
from tests.builders import (
    DAY,
    HOUR,
    SLOT,
    make_dataframe,
    make_reading,
    reopen_warehouse,
    make_consistent_reading,
    to_epoch_millis,
    baseline_congestion_index,
    write_tables,
)
from tests.comparing import assert_tables_equal, rows_of, run_sql, get_reference_sql

MONDAY = to_epoch_millis("2024-03-04")
SPLIT_DAY = "2024-04-01"
IS_HELD_OUT = "day(date_from_unix_date(try_cast(floor((time_stamp DIV 1000 + 28800) / 86400) AS INT))) % 5 = 0"


def query_detail(select_sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(f"{WITH_DETAIL} {select_sql}", data_dir).to_pandas()


def local(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def sample(spark, sample_dir) -> DataFrame:
    return load_readings(spark, sample_dir)


@pytest.fixture(scope="module")
def odd(spark, odd_dir) -> DataFrame:
    return load_readings(spark, odd_dir)


@pytest.mark.parametrize(
    "max_values", [200_000, 0], ids=["in one task", "by aggregation"]
)
def test_speed_limits_match_naive_sigma_clipping(spark, odd_rows, tmp_path, max_values):
    long_tail_rows = [
        make_reading(block_id="tail", speed=speed)
        for speed in [39.0, 41.0] * 20 + [60.0, 300.0, 5000.0]
    ]
    data_dir = write_tables(tmp_path, readings=odd_rows["readings"] + long_tail_rows)
    limits = {
        row[0]: row[1:]
        for row in block_speed_limits(
            load_readings(spark, data_dir), 3, max_values
        ).collect()
    }
    blocks = query_detail(
        "SELECT block_id, list(speed) FROM detail WHERE measured_speed > 0 GROUP BY 1",
        data_dir,
    )
    assert len(limits) == len(blocks)
    assert limits["tail"][:3] == (43, 40, 3)
    for block_id, speeds in blocks.itertuples(index=False):
        inliers, iterations = speeds.tolist(), 0
        while len(inliers) > 1:
            mean, margin = statistics.mean(inliers), 3 * statistics.stdev(inliers)
            if all(abs(speed - mean) <= margin for speed in inliers):
                break
            inliers, iterations = [
                speed for speed in inliers if abs(speed - mean) <= margin
            ], iterations + 1
        expected_stats = (
            (mean, mean - margin, mean + margin)
            if len(inliers) > 1
            else (inliers[0], None, None)
        )
        assert limits[block_id] == pytest.approx(
            (len(speeds), len(inliers), iterations, *expected_stats)
        )


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_adjusted_index_matches_ridge_regression_solution(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    cells = query_detail(
        "SELECT block_id, dt, hour, avg(exponent) AS cell FROM detail GROUP BY ALL",
        data_dir,
    ).dropna()
    block_idx, block_ids = pd.factorize(cells["block_id"])
    hour_idx = len(block_ids) + cells.groupby(["dt", "hour"]).ngroup().to_numpy()
    normal_matrix = np.eye(hour_idx.max() + 1)
    rhs = np.zeros(hour_idx.max() + 1)
    for row_idx in (block_idx, hour_idx):
        np.add.at(rhs, row_idx, cells["cell"].to_numpy() - cells["cell"].mean())
        for col_idx in (block_idx, hour_idx):
            np.add.at(normal_matrix, (row_idx, col_idx), 1)
    effects = np.linalg.solve(normal_matrix, rhs)[: len(block_ids)]

    result = (
        local(adjusted_block_index(load_readings(spark, data_dir)))
        .set_index("block_id")
        .loc[block_ids]
    )
    np.testing.assert_allclose(
        result["adjusted_index"],
        cells["cell"].mean() + effects - effects.mean(),
        atol=1e-7,
    )
    np.testing.assert_allclose(
        result[["cell_count", "raw_index"]],
        cells.groupby(block_idx)["cell"].agg(["size", "mean"]),
    )


def test_speed_shift_finds_change_point_and_uses_earliest_split_for_constant_speed(
    spark,
):
    rows = [
        make_reading(
            MONDAY + day * DAY, block_id="works", speed=50.0 if day < 9 else 20.0
        )
        for day in range(20)
    ]
    rows += [
        make_reading(MONDAY + day * DAY, block_id="flat", speed=33.3)
        for day in range(20)
    ]
    rows += [make_reading(MONDAY + day * DAY, block_id="short") for day in range(13)]
    assert rows_of(block_fits.block_speed_shift(make_dataframe(spark, rows))) == [
        ("flat", "2024-03-11", 7, 13, 33.3, 33.3),
        ("works", "2024-03-13", 9, 11, 50, 20),
    ]


def test_transitively_correlated_blocks_form_one_group_across_tiles(spark, tmp_path):
    # Series offset by one hour meet the correlation threshold; those offset by two hours do not.
    rush_hours = [*range(9), 15, 16, 20]
    rows = [
        make_reading(
            ts,
            block_id=f"b{i * 5 % 12}",
            exponent=baseline_congestion_index(ts, rush_hour),
        )
        for i, rush_hour in enumerate(rush_hours)
        for ts in range(MONDAY, MONDAY + 2 * DAY, HOUR)
    ]
    data_dir = write_tables(tmp_path, readings=rows)
    groups = network.co_congestion_groups(
        load_readings(spark, data_dir), tile_size=3
    ).toArrow()
    assert sorted(set(groups["group_size"].to_pylist())) == [1, 2, 9]
    assert_tables_equal(
        groups, run_sql(get_reference_sql("co_congestion_groups"), data_dir)
    )


def test_distinguishes_injected_sensor_faults_from_incident(spark):
    faults = {
        "frozen_speed": lambda row: {"speed": 43.25, "golen": 12 * row["go_time"]},
        "missing_speed": lambda row: {"speed": 0.0},
        "speed_against_travel": lambda row: {"golen": row["golen"] / 1000},
        "speed_against_index": lambda row: {
            "speed": 1.3 * row["speed"],
            "golen": 1.3 * row["golen"],
        },
        "wrong_clock": lambda row: {"time_stamp": MONDAY + 2 * DAY},
    }
    rng, rows = random.Random(2), []
    for name in [*faults, "crash", "quiet"]:
        for ts in range(MONDAY, MONDAY + 12 * DAY, 2 * SLOT):
            day, hour = divmod((ts - MONDAY) // HOUR, 24)
            incident_effect = 5 * (name == "crash" and day == 2 and 19 <= hour < 21)
            row = make_consistent_reading(
                rng,
                name,
                ts,
                baseline_congestion_index(ts) + incident_effect + rng.gauss(0, 0.3),
            )
            rows.append(row | faults[name](row) if name in faults and day == 2 else row)
    flagged_df = detect_sensor_faults(make_dataframe(spark, rows)).where(
        "verdict != 'normal'"
    )
    assert rows_of(flagged_df.select("block_id", "dt", "verdict", "symptom")) == [
        ("crash", "2024-03-06", "incident", None),
        *((name, "2024-03-06", "faulty", name) for name in sorted(faults)),
    ]


@pytest.mark.parametrize("sound_blocks", [0, 6])
def test_sensor_drift_is_flagged_only_after_onset_and_road_works_are_not_faults(
    spark, sound_blocks
):
    drift_rates = {"slower": -0.04, "faster": 0.04}
    rng, rows = random.Random(3), []
    for name in [*drift_rates, "works", *map(str, range(sound_blocks))]:
        for ts in range(MONDAY, MONDAY + 28 * DAY, 3 * SLOT):
            drift_days = min(max((ts - MONDAY) // DAY - 9, 0), 10)
            road_works_effect = 2 * (name == "works" and drift_days > 0)
            row = make_consistent_reading(
                rng,
                name,
                ts,
                baseline_congestion_index(ts) + road_works_effect + rng.gauss(0, 0.3),
            )
            factor = 1 + drift_rates.get(name, 0) * drift_days
            rows.append(
                row | {"speed": factor * row["speed"], "golen": factor * row["golen"]}
            )
    block_days = local(detect_sensor_faults(make_dataframe(spark, rows)))
    is_drifting = block_days["block_id"].isin(list(drift_rates))
    assert set(
        block_days[is_drifting & (block_days["dt"] < "2024-03-14")]["verdict"]
    ) == {"normal"}
    assert set(
        block_days[is_drifting & (block_days["dt"] >= "2024-03-17")]["verdict"]
    ) == {"faulty"}
    assert set(
        block_days[is_drifting & (block_days["dt"] >= "2024-03-22")]["symptom"]
    ) == {"drifting_speed"}
    assert "faulty" not in set(block_days[~is_drifting]["verdict"])


def test_forecasts_and_fault_scores_are_finite_for_extreme_values(spark):
    extreme_rows = [
        make_reading(block_id=str(value), speed=value, golen=value, go_time=value)
        for value in (5e-324, 1.7e308)
    ]
    raw_df = make_dataframe(spark, extreme_rows * 2)
    speeds = local(forecast.forecast_hourly_speed(raw_df, SPLIT_DAY))["predicted_speed"]
    assert speeds.between(0, math.inf, "neither").all()
    assert np.isfinite(local(detect_sensor_faults(raw_df))["fault_score"]).all()


class TestProfiles:
    @pytest.fixture
    def expected(self, sample_dir) -> pd.DataFrame:
        readings = query_detail(
            "SELECT block_id, hour, exponent FROM detail WHERE exponent IS NOT NULL",
            sample_dir,
        )
        readings = readings[
            readings.groupby("block_id")["exponent"].transform("size") >= 200
        ]
        hourly_means = readings.pivot_table(
            "exponent", index="hour", columns="block_id"
        ).reindex(range(24))
        return hourly_means.fillna(readings.groupby("block_id")["exponent"].mean()).T

    def test_similar_blocks_are_nearest_neighbours(self, sample, expected):
        peers = local(
            profiles.similar_blocks(profiles.daily_profiles(sample))
        ).sort_values("place")
        assert set(peers["block_id"]) == set(expected.index)
        for block_id, actual in peers.groupby("block_id"):
            nearest = (
                (((expected - expected.loc[block_id]) ** 2).sum(axis=1) ** 0.5)
                .drop(block_id)
                .nsmallest(5)
            )
            assert list(actual["peer_id"]) == list(nearest.index)
            np.testing.assert_allclose(actual["distance"], nearest)

    def test_clustering_converges_and_is_no_worse_than_equal_size_groups(
        self, sample, expected
    ):
        clustering = profiles.cluster_profiles(profiles.daily_profiles(sample))
        blocks = local(clustering.blocks).set_index("block_id").loc[expected.index]
        centroids = expected.groupby(blocks["cluster_no"]).mean()
        assert list(centroids.index) == [1, 2, 3, 4, 5]
        np.testing.assert_allclose(
            [profile for _, profile in rows_of(clustering.means)], centroids
        )
        distances = np.linalg.norm(
            expected.to_numpy()[:, None] - centroids.to_numpy(), axis=2
        )
        np.testing.assert_allclose(blocks["distance"], distances.min(axis=1), atol=1e-9)
        baseline_groups = np.array_split(
            expected.to_numpy()[expected.mean(axis=1).argsort()], 5
        )
        assert (blocks["distance"] ** 2).sum() <= sum(
            len(group) * group.var(axis=0).sum() for group in baseline_groups
        )

    def test_clustering_converges_on_many_random_profiles(self, spark):
        vectors = np.random.default_rng(3).uniform(0, 10, (2000, 24))
        table = pa.table(
            {"block_id": [f"{i:04}" for i in range(2000)], "profile": vectors.tolist()}
        )
        blocks = local(
            profiles.cluster_profiles(spark.createDataFrame(table)).blocks
        ).sort_values("block_id")
        centroids = (
            pd.DataFrame(vectors)
            .groupby(blocks["cluster_no"].to_numpy())
            .mean()
            .to_numpy()
        )
        nearest_cluster = (
            np.linalg.norm(vectors[:, None] - centroids, axis=2).argmin(axis=1) + 1
        )
        assert (nearest_cluster == blocks["cluster_no"]).mean() >= 0.995

    @pytest.mark.parametrize("levels", [[1] * 12 + [2, 3, 4, 9], [1] * 8 + [2]])
    def test_assigns_one_cluster_per_distinct_profile(self, spark, levels):
        rows = [
            make_reading(block_id=f"{i:02}", exponent=level / 3)
            for i, level in enumerate(levels)
        ]
        blocks = rows_of(
            profiles.cluster_profiles(
                profiles.daily_profiles(make_dataframe(spark, rows), 1)
            ).blocks
        )
        assert len({cluster_no for _, cluster_no, _ in blocks}) == len(set(levels))
        assert [distance for _, _, distance in blocks] == pytest.approx(
            [0] * len(levels)
        )


class TestForecasts:
    def test_speed_forecast_beats_block_mean_baseline(self, sample, sample_dir):
        training_clause = f"FROM detail WHERE measured_speed > 0 AND dt < '{SPLIT_DAY}'"
        means = query_detail(
            f"SELECT block_id, avg(speed) AS mean {training_clause} GROUP BY 1",
            sample_dir,
        )
        forecast_df = forecast.forecast_hourly_speed(sample, SPLIT_DAY)
        predictions = local(forecast_df).merge(means, on="block_id")
        assert len(predictions) == 168 * len(means)
        assert predictions["predicted_speed"].between(0, math.inf, "neither").all()
        model_mae, baseline_mae = (
            (predictions[name] - predictions["actual_speed"]).abs().mean()
            for name in ("predicted_speed", "mean")
        )
        assert model_mae <= 0.8 * baseline_mae
        assert forecast.forecast_errors(forecast_df).first()[1:] == pytest.approx(
            (model_mae, baseline_mae)
        )

    def test_speed_forecast_does_not_use_future_data(self, odd):
        history_df = odd.where(col("time_stamp") < to_epoch_millis(SPLIT_DAY))
        assert_tables_equal(
            *(
                forecast.forecast_hourly_speed(raw_df, SPLIT_DAY).drop("actual_speed")
                for raw_df in (odd, history_df)
            )
        )

    def test_persisted_jam_model_beats_base_rate_without_data_leakage(
        self, warehouse, sample, sample_dir
    ):
        examples = query_detail(
            """SELECT block_id, slot_start, max(avg(exponent)) OVER coming > 6 AS jam_followed
            FROM detail GROUP BY 1, 2
            WINDOW coming AS (PARTITION BY block_id ORDER BY slot_start
                RANGE BETWEEN INTERVAL 5 MINUTE FOLLOWING AND INTERVAL 30 MINUTE FOLLOWING)
            QUALIFY avg(exponent) <= 6 AND jam_followed IS NOT NULL""",
            sample_dir,
        )
        is_test = examples["slot_start"] >= SPLIT_DAY
        jam_onset.train_jam_onset(warehouse, sample, SPLIT_DAY)
        predictions = local(
            jam_onset.predict_jam_onset(reopen_warehouse(warehouse), sample, SPLIT_DAY)
        )
        assert (
            len(predictions)
            == len(predictions.merge(examples[is_test]))
            == is_test.sum()
        )
        labels = predictions["jam_followed"]
        base_rate = examples[~is_test]["jam_followed"].mean()
        assert ((predictions["probability"] - labels) ** 2).mean() <= 0.95 * (
            (base_rate - labels) ** 2
        ).mean()

        cutoff = datetime(2024, 4, 3, 8, 0)
        exponent = when(
            col("time_stamp") >= to_epoch_millis(str(cutoff)), 10.0
        ).otherwise(col("exponent"))
        perturbed_predictions = local(
            jam_onset.predict_jam_onset(
                warehouse, sample.withColumn("exponent", exponent), SPLIT_DAY
            )
        )
        before_cutoff = predictions[predictions["slot_start"] < cutoff].merge(
            perturbed_predictions, on=["block_id", "slot_start"]
        )
        assert len(before_cutoff) > 0
        assert before_cutoff["probability_x"].equals(before_cutoff["probability_y"])

    @pytest.mark.parametrize("day", [SPLIT_DAY, "1800-01-01"])
    def test_jam_probabilities_are_valid_with_edge_case_or_empty_training_data(
        self, warehouse, odd, day
    ):
        jam_onset.train_jam_onset(warehouse, odd, day)
        probabilities = local(jam_onset.predict_jam_onset(warehouse, odd, day))[
            "probability"
        ]
        assert len(probabilities) > 0
        assert probabilities.between(0, 1).all()


class TestImputation:
    def test_speed_imputer_halves_block_mean_baseline_error(
        self, warehouse, sample, sample_dir
    ):
        baseline = query_detail(
            """SELECT measured_speed, day(event_time) % 5 = 0 AS held_out,
                coalesce(avg(measured_speed) FILTER (NOT held_out) OVER (PARTITION BY block_id), 30) AS mean
            FROM detail QUALIFY held_out OR measured_speed IS NULL""",
            sample_dir,
        )
        imputation.train_speed_imputer(warehouse, sample)
        estimates = local(
            imputation.estimate_speeds(reopen_warehouse(warehouse), sample)
        )
        assert len(estimates) == len(baseline)
        model_mae = (
            (estimates["estimated_speed"] - estimates["measured_speed"]).abs().mean()
        )
        assert (
            model_mae
            <= 0.5 * (baseline["mean"] - baseline["measured_speed"]).abs().mean()
        )

    def test_level_classifier_halves_majority_class_baseline_errors(
        self, warehouse, sample, sample_dir
    ):
        readings = query_detail(
            "SELECT exponent, congestion_level, day(event_time) % 5 = 0 AS held_out FROM detail",
            sample_dir,
        )
        train_labels, test_labels = (
            split["congestion_level"]
            for _, split in readings.dropna().groupby("held_out")
        )
        imputation.train_level_classifier(warehouse, sample)
        predictions_df = imputation.predict_levels(reopen_warehouse(warehouse), sample)
        assert predictions_df.count() == len(readings) - len(train_labels)
        counts = imputation.confusion_counts(predictions_df).collect()
        assert sum(count for _, _, count in counts) == len(test_labels)
        error_count = sum(
            count for actual, predicted, count in counts if actual != predicted
        )
        assert error_count <= 0.5 * (test_labels != train_labels.mode()[0]).sum()

    @pytest.mark.parametrize(
        ("train", "score", "hidden", "shown_as"),
        [
            (
                imputation.train_speed_imputer,
                imputation.estimate_speeds,
                "speed",
                "measured_speed",
            ),
            (
                imputation.train_level_classifier,
                imputation.predict_levels,
                "exponent",
                "true_level",
            ),
        ],
    )
    def test_held_out_values_do_not_leak_into_predictions(
        self, warehouse, odd, train, score, hidden, shown_as
    ):
        outputs = []
        for raw_df in (
            odd,
            odd.withColumn(hidden, expr(f"IF({IS_HELD_OUT}, 7, {hidden})")),
        ):
            train(warehouse, raw_df)
            outputs.append(score(warehouse, raw_df).drop(shown_as).toArrow())
        assert_tables_equal(*outputs)

    @pytest.mark.parametrize("training_rows", ["block_id = '1'", "false"])
    def test_predictions_are_valid_for_unseen_blocks_and_null_inputs(
        self, spark, warehouse, odd, training_rows
    ):
        imputation.train_speed_imputer(warehouse, odd.where(training_rows))
        imputation.train_level_classifier(warehouse, odd.where(training_rows))
        null_reading = make_reading(
            block_id="unseen", speed=None, golen=None, exponent=None, go_time=None
        )
        raw_df = odd.unionByName(make_dataframe(spark, [null_reading]))
        speeds = local(imputation.estimate_speeds(warehouse, raw_df))["estimated_speed"]
        assert speeds.between(0, math.inf, "neither").all()
        assert (
            local(imputation.predict_levels(warehouse, raw_df))["predicted_level"]
            .isin(LEVELS)
            .all()
        )
