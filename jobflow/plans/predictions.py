"""Train the job models and persist their predictions and evaluation metrics."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, lit

from jobflow.functions.columns import named_struct
from jobflow.functions.times import timestamp_literal
from jobflow.learning import job_models
from jobflow.sources.store import Store

# Scoring functions, keyed by the name of their predictions table.
MODELS = {
    "failure_risks": job_models.score_failure_risk,
    "run_times": job_models.score_run_time,
}
MODEL_METRICS = "model_metrics"

logger = logging.getLogger(__name__)


def score_jobs(store: Store, model_name: str, held_out_from: datetime) -> DataFrame:
    """Train a model on the jobs before ``held_out_from``, then score the held-out jobs and evaluate on them."""
    with store.change() as change:
        examples = job_models.build_job_examples(
            *change.before.read_all("jobs", "job_state", "payloads"), held_out_from
        )
        scored = MODELS[model_name](examples)
        logger.info("%s on held-out jobs: %s", model_name, scored.metrics)
        metric_structs = [
            named_struct(metric=lit(name), value=lit(value).cast("double"))
            for name, value in scored.metrics.items()
        ]
        metrics = store.spark.range(1, numPartitions=1).select(
            lit(model_name).alias("model"),
            timestamp_literal(held_out_from).alias("held_out_from"),
            inline(array(*metric_structs)),
        )
        change.upsert(MODEL_METRICS, metrics, ["model", "held_out_from", "metric"])
        return change.replace(model_name, scored.rows).result()
