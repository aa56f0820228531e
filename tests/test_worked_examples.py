"""Test queries on small synthetic tables against hand-calculated results."""

import math
from datetime import date, datetime

import pandas as pd
import pytest
from pytest import approx

from pedalcast.errors import MissingColumnsError
from pedalcast.operators.levels import summarize_ordered_levels
from pedalcast.plans import catalog
from pedalcast.schema import COUNT_COLUMN, FEED_MEASURE_COLUMNS, MEASURE_COLUMNS
from tests.awkward_tables import CSV_HEADER_LINE, VALID_CSV_LINE
from tests.support import collect_by_key

MONDAY = date(2021, 3, 1)
WEDNESDAY = date(2021, 3, 3)
EARLY = datetime(2023, 3, 1, 8)
LATE = datetime(2023, 3, 2, 9)
IDS = {"system_id": 1, "zone_id": 7}
LABELS = {"seasons": "Spring", "holiday": "No Holiday", "functioning_day": "Yes"}

TABLES = {
    "hourly_demand": IDS
    | dict.fromkeys(MEASURE_COLUMNS, 0.0)
    | LABELS
    | {
        "obs_id": [1, 2, 3, 4, 5],
        "date": [MONDAY] * 4 + [WEDNESDAY],
        "hour": [0, 0, 6, 6, 6],
        COUNT_COLUMN: [0, 1, 4, 9, 100],
        "temperature": [0, 10, 10, math.inf, 30],
        "humidity": [0.0, 2, 8, 18, 200],
        "rainfall": [0, 1, -1, 3, math.nan],
        "holiday": ["Holiday", "No Holiday", "No Holiday", None, "Fair"],
    },
    "rental_feed": IDS
    | dict.fromkeys(FEED_MEASURE_COLUMNS.values(), 0.0)
    | LABELS
    | {
        "record_id": [1, 1, 2, 3, 4],
        "received_at": [EARLY, EARLY, LATE, LATE, LATE],
        "date_text": ["1/3/2023", "1/3/2023", "01/03/2023", "30/2/2023", "1/3/2023"],
        "hour": [5, 5, 5, 24, 5],
        COUNT_COLUMN: [10, 10, 20, -1, -1],
        "seasons": [" Spring", " Spring", "Spring", None, "Winter"],
        "remark": "",
    },
    "forecast_log": IDS
    | {
        "forecast_id": [1, 2, 3, 4],
        "model": ["glm", "glm", "trees", "trees"],
        "date": MONDAY,
        "hour": [0, 0, 0, 1],
        "actual": [4, 4, 4, 9],
        "predicted": [16.0, 1.0, 4.0, math.inf],
        "logged_at": [EARLY, LATE, EARLY, EARLY],
    },
    "rental_files": IDS
    | {
        "file_id": [1, 2, 3],
        "file_name": "a.csv",
        "received_at": EARLY,
        "csv_bytes": [
            f"{CSV_HEADER_LINE}\n{VALID_CSV_LINE}\n".encode("latin-1"),
            b"\r\n Date ,z,Hour,A,z\n1",
            b"",
        ],
    },
    "glm_terms": {
        "feature": ["intercept", "temperature"],
        "fill_value": [0.0, 20.0],
        "center": [0.0, 10.0],
        "spread": [1.0, 10.0],
        "coefficient": [math.log(4), math.log(4)],
    },
    "tree_nodes": {
        "tree_no": [0, 1, 1, 1],
        "node_no": [1, 1, 2, 3],
        "feature": [None, "temperature", None, None],
        "threshold": [0.0, 10.0, 0.0, 0.0],
        "missing_left": [False, True, False, False],
        "leaf_value": [math.log(4), 0.0, 0.0, math.log(25)],
    },
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("worked")
    for table_name, columns in TABLES.items():
        table_pdf = pd.DataFrame(columns)
        if "hour" in table_pdf:
            table_pdf["hour"] = table_pdf["hour"].astype(
                "int32" if table_name == "rental_feed" else "int16"
            )
        table_pdf.to_parquet(
            tables_dir / f"{table_name}.parquet",
            coerce_timestamps="us",
            store_schema=False,
        )
    return str(tables_dir)


# Maps each query to (row filter, selected columns, expected rows). The Tweedie deviance at power
# 1.5 is 4 * (sqrt(y) - sqrt(m))^2 / sqrt(m) for actual y and prediction m; the hourly_demand counts
# have square roots 0, 1, 2, 3 and 10. MD5 hashing assigns observations 3 and 4 to the validation
# set and the zone to fold 2.
EXPECTED = {
    "csv_header_check": (
        "true",
        "file_id, n_columns, n_missing, extra_headers",
        [(1, 14, 0, ""), (2, 5, 12, "A|z"), (3, 0, 14, "")],
    ),
    "read_rental_csv": (
        "true",
        f"file_id, row_no, date_text, {COUNT_COLUMN}, dew_point_temp",
        [(1, 1, "01/03/2023", 38, -1.6)],
    ),
    "feed_quality_audit": (
        "n_bad > 0",
        "rule_no, n_rows, n_bad, n_zones, min_record_id",
        [(1, 5, 1, 1, 3), (2, 5, 1, 1, 3), (3, 5, 2, 1, 3)],
    ),
    "clean_rental_feed": (
        "true",
        "record_id, seasons, month, day_of_week",
        [(1, "Spring", 3, 2), (1, "Spring", 3, 2), (2, "Spring", 3, 2)],
    ),
    "zone_time_coverage": (
        "true",
        "n_rows, n_hours, n_repeated_hours, n_missing_hours, n_complete_days",
        [(5, 3, 2, 69, 0)],
    ),
    "demand_histogram_by_system": (
        "n > 0",
        "bin, bin_lo, bin_hi, n",
        [(0, 0, 2, 2), (2, 4, 6, 1), (4, 8, 10, 1), (49, 98, 100, 1)],
    ),
    "weather_histograms": (
        "n > 0 AND feature IN ('temperature', 'snowfall')",
        "bin, bin_lo, n",
        [(0, 0, 1), (10, 10, 2), (15, 0, 5), (29, 29, 1)],
    ),
    "precipitation_intensity_histograms": (
        "n > 0",
        "feature, bin, bin_hi, n",
        [("rainfall", 0, 1.1, 1), ("rainfall", 19, 3, 1)],
    ),
    "box_statistics": (
        f"feature IN ('{COUNT_COLUMN}', 'temperature')",
        "n, q1, median, q3, whisker_lo, whisker_hi, n_below, n_above",
        [(4, 7.5, 10, 15, 0, 15, 0, 1), (5, 1, 4, 9, 0, 9, 0, 1)],
    ),
    "demand_outliers_by_system": ("true", "obs_id, side, fence", [(5, "high", 21)]),
    "demand_scatter_grid": (
        "feature = 'temperature'",
        "x_bin, y_bin, n, mean_x, mean_y",
        [(0, 0, 1, 0, 0), (10, 0, 1, 10, 1), (10, 2, 1, 10, 4), (29, 49, 1, 30, 100)],
    ),
    "hourly_profile_by_system": (
        "true",
        "hour, n, mean_count",
        [(0, 2, 0.5), (6, 3, 113 / 3)],
    ),
    "mean_demand_by_hour_season": (
        "true",
        "hour, seasons, mean_count",
        [(0, "Spring", 0.5), (6, "Spring", 113 / 3)],
    ),
    "cyclical_encode": (
        "obs_id = 3",
        "hour_sin, hour_cos, month_sin, month_cos, day_of_week_sin, day_of_week_cos",
        [(1, 0, 1, 0, 0, 1)],
    ),
    "feed_column_profile": (
        "column_name = 'seasons'",
        "n_rows, n_present, n_null",
        [(5, 4, 1)],
    ),
    "label_describe": (
        "column_name = 'seasons'",
        "n, n_distinct, top_value, top_count",
        [(4, 3, " Spring", 2)],
    ),
    "feature_correlation_matrix": (
        "feature_a = 'temperature' AND feature_b = 'rainfall'",
        "n, correlation",
        [(3, 0)],
    ),
    "target_correlations": ("feature = 'humidity'", "n, correlation", [(5, 1)]),
    "target_correlations_by_system": (
        "feature = 'humidity'",
        "n, correlation",
        [(5, 1)],
    ),
    "hash_split_by_zone": ("obs_id = 3", "bucket, sample", [(12, "train")]),
    "split_balance_report": (
        "true",
        "n, n_hours, proportion, mean_count, zero_share, mean_temperature, rain_share",
        [(2, 1, 0.4, 6.5, 0, 10, 0.5), (3, 2, 0.6, 101 / 3, 1 / 3, 40 / 3, 1 / 3)],
    ),
    "one_hot_vocabulary": (
        "feature = 'holiday' AND level != 'Holiday'",
        "level, n_train, n_validation, role, is_fill",
        [("Fair", 1, 0, "reference", True), ("No Holiday", 1, 1, "encoded", False)],
    ),
    "preprocessing_statistics": (
        "feature = 'temperature'",
        "median, mean, std",
        [(10, 40 / 3, math.sqrt(1_400) / 3)],
    ),
    "zone_fold_statistics": (
        "feature = 'temperature' AND fold IN (1, 2)",
        "fold, n_present, median",
        [(1, 3, 10), (2, 0, None)],
    ),
    "glm_design_matrix": (
        "obs_id IN (1, 4)",
        "temperature, rain_binary_1, holiday_term",
        [
            (-40 / math.sqrt(1_400), 0, "holiday_Holiday"),
            (-10 / math.sqrt(1_400), 1, None),
        ],
    ),
    "tree_design_matrix": (
        "obs_id IN (1, 4)",
        "temperature, rain_binary, holiday_term",
        [(0, 0, "holiday_Holiday"), (10, 1, None)],
    ),
    "tree_staged_deviance": (
        "true",
        "tree_no, n, tweedie_deviance, mean_prediction",
        [(0, 2, 1, 4), (0, 3, 46, 4), (1, 2, 1, 4), (1, 3, 10 / 3, 36)],
    ),
    "stored_models_metrics_by_condition": (
        "true",
        "model, rain_binary, mae",
        [("glm", 0, 0), ("glm", 1, 7), ("trees", 0, 0), ("trees", 1, 5)],
    ),
    "tweedie_deviance_by_power": (
        "model = 'glm'",
        "power, mean_deviance",
        [(0, 76.5), (1, 9), (1.5, 4), (2, 2.25)],
    ),
    "score_stored_glm": (
        "true",
        "obs_id, predicted",
        [(1, 1), (2, 4), (3, 4), (4, 16), (5, 64)],
    ),
    "score_stored_trees": (
        "true",
        "obs_id, predicted",
        [(1, 4), (2, 4), (3, 4), (4, 4), (5, 100)],
    ),
    "forecast_metrics": (
        "true",
        "model, tweedie_deviance, rmse, mae",
        [("glm", 4, math.sqrt(76.5), 7.5), ("trees", 0, 0, 0)],
    ),
    "forecast_metrics_by_system_hour": (
        "hour = 0",
        "model, mae",
        [("glm", 7.5), ("trees", 0)],
    ),
    "model_comparison_by_zone": (
        "true",
        "n_hours, glm_deviance, trees_deviance, glm_mae, winner",
        [(1, 4, 0, 3, "trees")],
    ),
    "predicted_vs_actual_grid": (
        "true",
        "model, actual_bin, predicted_bin, n, lo, hi",
        [
            ("glm", 10, 0, 1, 1, 16),
            ("glm", 10, 49, 1, 1, 16),
            ("trees", 25, 25, 1, 3.5, 4.5),
        ],
    ),
    "stream_csv_intake": (
        "true",
        "n_files, n_accepted, n_refused, n_rows, total_rentals",
        [(3, 1, 2, 1, 38)],
    ),
    "stream_feed_quality": (
        "true",
        "n_rows, n_valid, n_bad_date, n_bad_hour, n_negative_count",
        [(2, 2, 0, 0, 0), (3, 1, 1, 0, 1)],
    ),
    "stream_hour_season_means": (
        "true",
        "hour, seasons, n, mean_count",
        [(5, "Spring", 2, 15)],
    ),
    "stream_latest_observations": (
        "true",
        f"record_id, {COUNT_COLUMN}, n_versions",
        [(2, 20, 2)],
    ),
    "stream_daily_forecast_metrics": (
        "true",
        "model, mae",
        [("glm", 7.5), ("trees", 0)],
    ),
}


def test_level_summary_follows_specified_order(spark, folder):
    level_order = {"holiday": ["No Holiday", "Closed", "Holiday"], "hour": [6]}
    summary_df = summarize_ordered_levels(catalog.history(spark, folder), level_order)
    assert {
        key: row[1:]
        for key, row in collect_by_key(summary_df, "feature", "position").items()
    } == {
        ("holiday", 1): ("No Holiday", 1, 2, 2.5),
        ("holiday", 2): ("Closed", 2, 0, None),
        ("holiday", 3): ("Holiday", 3, 1, 0),
        ("hour", 1): ("6", 1, 3, 113 / 3),
    }


def test_level_summary_defaults_to_code_point_order(spark):
    holiday_values = ["\U0001f6b2", "a", None, "\uff21", " a", "B", "a"]
    input_df = spark.createDataFrame(
        list(enumerate(holiday_values)), f"{COUNT_COLUMN} long, holiday string"
    )
    summary_df = (
        summarize_ordered_levels(input_df, {"holiday": None})
        .orderBy("position")
        .drop("feature")
    )
    assert list(map(tuple, summary_df.collect())) == [
        (" a", 1, 1, 4),
        ("B", 2, 1, 5),
        ("a", 3, 2, 3.5),
        ("\uff21", 4, 1, 3),
        ("\U0001f6b2", 5, 1, 0),
    ]


def test_level_summary_returns_each_specified_level_once_for_empty_input(spark, folder):
    empty_df = catalog.history(spark, folder).limit(0)
    summary_df = summarize_ordered_levels(
        empty_df, {"hour": [6, 0, 6], "holiday": None}
    )
    assert sorted(summary_df.collect()) == [
        ("hour", "0", 2, 0, None),
        ("hour", "6", 1, 0, None),
    ]


def test_level_summary_rejects_empty_features_and_missing_columns(spark, folder):
    history_df = catalog.history(spark, folder)
    with pytest.raises(ValueError, match="at least one"):
        summarize_ordered_levels(history_df, {})
    with pytest.raises(MissingColumnsError, match="weather"):
        summarize_ordered_levels(history_df, {"hour": None, "weather": ["dry"]})
