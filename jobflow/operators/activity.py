"""Daily activity metrics from the state log: active job and user counts, and noisy jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
)

from jobflow.functions.times import utc_day
from jobflow.operators.keyed import lookup_join
from jobflow.operators.state_log import keyed_by_job_id

# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_PRECISION = 14
WEEK_DAYS = 7


def _count_rows_per_job_and_day(job_state: DataFrame) -> DataFrame:
    return job_state.groupBy(utc_day("sent_at").alias("report_day"), "job_id").agg(
        count("*").alias("job_rows")
    )


def estimate_active_jobs_and_users(jobs: DataFrame, job_state: DataFrame) -> DataFrame:
    """Estimate distinct jobs and users per day and trailing week. Weekly counts merge the daily HLL sketches."""
    daily_sketches = (
        _count_rows_per_job_and_day(job_state)
        .join(keyed_by_job_id(jobs), "job_id")
        .groupBy("report_day")
        .agg(
            F.sum("job_rows").alias("state_rows"),
            hll_sketch_agg("job_id", SKETCH_PRECISION).alias("jobs"),
            hll_sketch_agg("user_id", SKETCH_PRECISION).alias("users"),
        )
    )
    is_report_day = col("days_later") == 0
    return (
        daily_sketches.withColumn(
            "days_later", explode(sequence(lit(0), lit(WEEK_DAYS - 1)))
        )
        .groupBy(date_add("report_day", "days_later").alias("report_day"))
        .agg(
            F.max(when(is_report_day, col("state_rows"))).alias("state_rows"),
            F.max(when(is_report_day, hll_sketch_estimate("jobs"))).alias("day_jobs"),
            F.max(when(is_report_day, hll_sketch_estimate("users"))).alias("day_users"),
            hll_sketch_estimate(hll_union_agg("jobs")).alias("week_jobs"),
            hll_sketch_estimate(hll_union_agg("users")).alias("week_users"),
        )
        .filter(col("state_rows").isNotNull())
    )


def find_noisy_jobs(job_state: DataFrame, min_percent: int = 2) -> DataFrame:
    """Return the jobs that wrote at least ``min_percent`` percent of a day's state rows, with exact counts."""
    job_counts = _count_rows_per_job_and_day(job_state)
    daily_totals = job_state.groupBy(utc_day("sent_at").alias("report_day")).agg(
        count("*").alias("day_rows")
    )
    return (
        lookup_join(job_counts, daily_totals, "report_day", "inner")
        .filter(col("job_rows") * 100 >= col("day_rows") * min_percent)
        .select(
            "report_day", "job_id", "day_rows", col("job_rows").alias("estimated_rows")
        )
    )
