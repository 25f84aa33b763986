"""Tests that validate approximate queries against exact values and models against held-out data."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest

from tablesync.queries import reports
from tests.brute_force import responses, tables
from tests.compare import assert_same_rows, to_tuples

LEARN_FROM = datetime(2024, 10, 1, tzinfo=UTC)
LEARN_UNTIL = datetime(2024, 10, 22, tzinfo=UTC)
HOUR = timedelta(hours=1)


@pytest.fixture(scope="module")
def large(data_root) -> str:
    """Return the path of a dataset large enough to make sketches approximate and to train models."""
    return str(data_root / "sf0.1")


@pytest.fixture(params=["small", "large"])
def folder(request, dataset, large) -> str:
    return dataset if request.param == "small" else large


def group_changes_by_day(data_dir, ts_col):
    return tables.group_by(
        tables.load(data_dir, "account_changes"),
        lambda change: getattr(change, ts_col).date(),
    )


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_distinct_keys(spark, folder):
    seen_keys, expected = set(), []
    for day, changes in sorted(group_changes_by_day(folder, "landed_at").items()):
        keys = {change.account_id for change in changes}
        seen_keys |= keys
        expected.append(
            (day, len(changes), approx_count(len(keys)), approx_count(len(seen_keys)))
        )
    assert sorted(to_tuples(reports.approx_changed_keys(spark, folder))) == expected


def test_lag_quantiles(spark, folder):
    by_day = group_changes_by_day(folder, "commit_ts")
    for day, count, *estimates, max_lag in to_tuples(
        reports.approx_lag_quantiles(spark, folder)
    ):
        lags = sorted(
            (change.landed_at - change.commit_ts) // timedelta(microseconds=1)
            for change in by_day.pop(day)
        )
        assert (count, max_lag, estimates) == (len(lags), lags[-1], sorted(estimates))
        for quantile, lag in zip((0.5, 0.95, 0.99), estimates):
            left = bisect_left(lags, lag)
            right = bisect_right(lags, lag)
            assert (
                left < right
                and left <= (quantile + 0.005) * count + 1
                and right >= (quantile - 0.005) * count - 1
            )
    assert not by_day


def test_hot_keys(spark, folder):
    reported = tables.group_by(
        to_tuples(reports.approx_hot_keys(spark, folder)), lambda row: row[0]
    )
    for day, changes in group_changes_by_day(folder, "landed_at").items():
        counts, total = Counter(change.account_id for change in changes), len(changes)
        assert {key for key, count in counts.items() if count >= total / 100} <= {
            row[1] for row in reported[day]
        }
        for _, key, estimate, day_rows in reported[day]:
            assert (
                day_rows == total
                and abs(estimate - counts[key]) <= total / 200 <= counts[key]
            )


def test_column_profile(spark, folder):
    expected = []
    for db_kind in ("mysql", "postgres"):
        for table, rows in sorted(
            tables.group_by(
                tables.snapshot(folder, db_kind), lambda row: row.table
            ).items()
        ):
            for column in sorted(rows[0].image):
                values = [
                    row.image[column] for row in rows if row.image[column] is not None
                ]
                exact_stats = (
                    len(rows),
                    len(rows) - len(values),
                    max(map(len, values), default=None),
                )
                expected.append(
                    (
                        db_kind,
                        *table,
                        column,
                        *exact_stats,
                        approx_count(len(set(values))),
                    )
                )
    assert sorted(to_tuples(reports.approx_column_profile(spark, folder))) == expected


def count_changes_by_hour(data_dir):
    changes = {
        (change.lsn, change.row_seq): change
        for change in tables.load(data_dir, "account_changes")
    }
    return Counter(
        (c.op, c.commit_ts.replace(minute=0, second=0, microsecond=0))
        for c in changes.values()
    )


def test_forecast_covers_every_hour_of_week(spark, dataset):
    forecast_df = reports.change_volume_forecast(spark, dataset)
    counts = count_changes_by_hour(dataset)
    op_hours = [(op, LEARN_UNTIL + hour * HOUR) for op in "IUD" for hour in range(168)]
    assert_same_rows(
        forecast_df.drop("predicted_count"),
        [(*op_hour, counts[op_hour]) for op_hour in op_hours],
    )
    assert all(0 <= predicted < math.inf for *_, predicted in to_tuples(forecast_df))


def test_forecast_outperforms_mean_baseline(spark, large):
    counts = count_changes_by_hour(large)
    for op, rows in tables.group_by(
        to_tuples(reports.change_volume_forecast(spark, large)), lambda row: row[0]
    ).items():
        train_counts = [
            counts[op, LEARN_FROM + hour * HOUR]
            for hour in range((LEARN_UNTIL - LEARN_FROM) // HOUR)
        ]
        error = sum(abs(actual - predicted) for *_, actual, predicted in rows)
        assert error <= 0.75 * sum(
            abs(actual - statistics.mean(train_counts)) for *_, actual, _ in rows
        )


def load_job_durations(data_dir):
    """Return successful job durations in seconds, keyed by job ID, as a (train, test) split."""
    train, test = {}, {}
    for job in responses.get_latest_records(
        data_dir, responses.GITHUB, "workflow_jobs"
    ):
        conclusion, created, started, ended = responses.fields(
            job, "conclusion @created_at @started_at @completed_at"
        )
        if (
            conclusion == "success"
            and created
            and started
            and ended
            and ended > started
        ):
            (train if created < LEARN_UNTIL else test)[int(job.key)] = int(
                (ended - started).total_seconds()
            )
    return train, test


def test_predicts_deterministic_positive_duration_for_every_held_out_job(
    spark, dataset
):
    predictions = to_tuples(reports.job_duration_model(spark, dataset))
    assert_same_rows(
        [row[:2] for row in predictions], load_job_durations(dataset)[1].items()
    )
    assert all(0 < predicted < math.inf for *_, predicted in predictions)
    assert_same_rows(reports.job_duration_model(spark, dataset), predictions)


def test_duration_model_outperforms_median_baseline(spark, large):
    median = statistics.median(load_job_durations(large)[0].values())
    predictions = to_tuples(reports.job_duration_model(spark, large))
    error = sum(
        abs(math.log(predicted / actual)) for _, actual, predicted in predictions
    )
    assert error <= 0.5 * sum(
        abs(math.log(median / actual)) for _, actual, _ in predictions
    )
