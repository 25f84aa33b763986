"""Small statistical models fitted with aggregations. Sums are exact, so refitting is deterministic."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.functions.expressions import integer_divide
from tablesync.functions.times import (
    HOUR,
    timestamp_literal,
    micros_of,
    seconds_between,
)
from tablesync.operators.joins import skew_join
from tablesync.sinks.workspace import stage, stage_measured
from tablesync.sources.feeds import GITHUB
from tablesync.sources.responses import field, get_latest_records, time_field

_HOURS_PER_DAY = 24
_DAYS_PER_WEEK = 7

# Categorical factors of the job duration model, each mapped to the columns that identify its levels.
_DURATION_FACTORS = {
    "runner": ["labels"],
    "job": ["workflow_name", "name"],
    "repository": ["repo"],
}
# Pseudo-count that shrinks each effect towards zero, equivalent to this many extra jobs with zero residual.
_SHRINKAGE = 0.5
_EXACT_DECIMAL_TYPE = "decimal(24,9)"


def forecast_change_volume(
    changes: DataFrame, dedup_keys: list[str], train_start: str, train_end: str
) -> DataFrame:
    """Forecast the number of distinct changes per `op` and hour for the week after the training period.

    The model multiplies the op's mean by day-of-week and hour-of-day seasonal factors. Its 31 parameters
    are stable on low-volume tables, where a mean per hour of the week would be mostly noise.
    """
    start_hour = micros_of(train_start) // HOUR
    split_hour = micros_of(train_end) // HOUR
    hour = F.col("hour")

    def training_mean(*season: Column) -> Column:
        return F.avg(F.when(hour < split_hour, F.col("actual_count"))).over(
            Window.partitionBy("op", *season)
        )

    def seasonality(season: Column) -> Column:
        return F.coalesce(
            F.try_divide(training_mean(season), training_mean()), F.lit(1)
        )

    weekday = F.pmod(integer_divide(hour, _HOURS_PER_DAY), _DAYS_PER_WEEK)
    prediction = (
        F.zeroifnull(training_mean())
        * seasonality(weekday)
        * seasonality(F.pmod(hour, _HOURS_PER_DAY))
    )
    return (
        _count_hourly_changes(
            changes,
            dedup_keys,
            start_hour,
            split_hour + _HOURS_PER_DAY * _DAYS_PER_WEEK,
        )
        .repartition("op")
        .withColumn("predicted_count", prediction)
        .filter(hour >= split_hour)
        .select(
            "op",
            F.timestamp_micros(hour * HOUR).alias("hour_start"),
            "actual_count",
            "predicted_count",
        )
    )


def _count_hourly_changes(
    changes: DataFrame, dedup_keys: list[str], start_hour: int, end_hour: int
) -> DataFrame:
    """Count distinct changes per op and epoch hour in [`start_hour`, `end_hour`), filling gaps with zero."""
    start_ts, end_ts = (
        F.timestamp_micros(F.lit(hour * HOUR)) for hour in (start_hour, end_hour)
    )
    distinct_changes = (
        changes.filter((F.col("commit_ts") >= start_ts) & (F.col("commit_ts") < end_ts))
        .select(
            *dedup_keys,
            "op",
            integer_divide(F.unix_micros("commit_ts"), HOUR).alias("hour"),
        )
        .distinct()
        .selectExpr("op", "hour", "1 AS weight")
    )
    hours = changes.sparkSession.range(start_hour, end_hour, numPartitions=1)
    time_spine = hours.selectExpr(
        "explode(array('I', 'U', 'D')) AS op", "id AS hour", "0 AS weight"
    )
    return (
        distinct_changes.unionByName(time_spine)
        .groupBy("op", "hour")
        .agg(F.sum("weight").alias("actual_count"))
    )


def predict_job_durations(
    pages: DataFrame, train_end: str, num_iterations: int = 2
) -> DataFrame:
    """Train on the successful jobs created before `train_end` and predict the durations of the later ones.

    Log duration is modeled as a mean plus one effect per factor. Each effect is fitted in turn to the residuals
    of the others (backfitting). Effects are stored as DataFrames because there can be many repositories.
    """
    is_training = F.col("created_at") < timestamp_literal(train_end)
    log_seconds = F.col("log_seconds")
    training_mean = F.avg(F.when(is_training, log_seconds)).cast("double")
    jobs, metrics = stage_measured(
        _get_successful_jobs(pages), "jobs", mean=training_mean
    )
    fitted = F.lit(metrics["mean"] or 0.0) + F.col("effects")

    effects: dict[str, DataFrame] = {}
    shrunk_effect = F.sum((log_seconds - fitted).cast(_EXACT_DECIMAL_TYPE)).cast(
        "double"
    ) / (F.count("*") + _SHRINKAGE)
    for factor in list(_DURATION_FACTORS) * num_iterations:
        effects.pop(factor, None)
        groups = _with_effects(jobs.filter(is_training), effects).groupBy(factor)
        effects[factor] = stage(
            groups.agg(shrunk_effect.alias(f"{factor}_effect")), "effects"
        )
    holdout_jobs = _with_effects(jobs.filter(~is_training), effects)
    return holdout_jobs.select(
        "job_id", "actual_seconds", F.exp(fitted).alias("predicted_seconds")
    )


def _get_successful_jobs(pages: DataFrame) -> DataFrame:
    jobs = get_latest_records(
        pages,
        GITHUB.only("workflow_jobs"),
        "repo",
        F.sort_array(field("labels", data_type="array<string>")).alias("labels"),
        *map(field, ["workflow_name", "name", "conclusion"]),
        *map(time_field, ["created_at", "started_at", "completed_at"]),
    )
    duration_seconds = seconds_between("started_at", "completed_at")
    return jobs.filter("conclusion = 'success' AND completed_at > started_at").select(
        F.col("record_key").try_cast("bigint").alias("job_id"),
        "created_at",
        duration_seconds.alias("actual_seconds"),
        F.log(F.greatest(duration_seconds, F.lit(1)))
        .cast(_EXACT_DECIMAL_TYPE)
        .alias("log_seconds"),
        *(
            F.xxhash64(*columns).alias(factor)
            for factor, columns in _DURATION_FACTORS.items()
        ),
    )


def _with_effects(df: DataFrame, effects: dict[str, DataFrame]) -> DataFrame:
    """Add an `effects` column with the sum of each row's fitted effects. Unseen factor levels contribute zero."""
    for factor, effect_df in effects.items():
        df = skew_join(df, effect_df, [factor], "left")
    return df.withColumn(
        "effects", sum((F.zeroifnull(f"{name}_effect") for name in effects), F.lit(0.0))
    )
