"""Streaming jobs for estimate requests and logged scores.

The request streams keep every request id in state, because duplicates must be detected no matter how
late they arrive. The state is partitioned evenly by id and stored on disk, regardless of session config.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmark.errors import ArtifactError
from deedmark.ml.artifacts import has_artifacts, load_artifacts
from deedmark.ml.lineup import DEFAULT_MODEL_CONFIGS, ModelConfigs
from deedmark.operators.requests import checked_requests, once_per_request
from deedmark.plans.accuracy.logged_scores import monthly_accuracy
from deedmark.plans.estimates.scoring import estimates_for, rejections_of
from deedmark.plans.modelling.evaluation import read_year_data
from deedmark.plans.modelling.production import no_evaluation, publish_model
from deedmark.scope import DEFAULT_SCOPE, Scope
from deedmark.sources.output import JobOutput
from deedmark.sources.storage import exists, read_json, write_json
from deedmark.sources.tables import write_table
from deedmark.streaming.sinks import (
    run_available_now,
    write_snapshot,
    use_rocksdb_state_store,
    read_sink_table,
    stream_table,
)


def stream_request_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Maintain daily counts of accepted and rejected requests in `request_outcomes`.

    Late-arriving requests are counted by event date. Requests without a timestamp are dropped.
    """
    raw_requests = stream_table(spark, data_dir, "estimate_requests").dropna(
        subset="requested_at"
    )
    validated = checked_requests(raw_requests, scope).withColumn(
        "request_day", F.to_date("requested_at")
    )
    keys = ["request_day", "outcome"]
    counts = (
        once_per_request(validated, *keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("n_requests"))
    )
    with use_rocksdb_state_store(spark):
        return write_snapshot(
            counts, JobOutput.at(spark, output_dir), "request_outcomes"
        )


def _pin_model(output: JobOutput, model_id: str) -> None:
    """Pin the output directory to the first model used with it; raise `ArtifactError` for any other."""
    pin_path = output.path("pinned_model.json")
    if not exists(output.spark, pin_path):
        write_json(output.spark, pin_path, {"model_id": model_id})
    pinned_id = read_json(output.spark, pin_path)["model_id"]
    if pinned_id != model_id:
        raise ArtifactError(
            f"{output.folder} holds estimates of model {pinned_id}; {model_id} needs a new folder."
        )


def stream_estimates(
    spark: SparkSession,
    data_dir: str,
    artifact_dir: str | None = None,
    output_dir: str | None = None,
    lineup: ModelConfigs = DEFAULT_MODEL_CONFIGS,
    scope: Scope = DEFAULT_SCOPE,
    processed_path: str | None = None,
) -> DataFrame:
    """Deduplicate and score new requests, appending to `estimates` or reporting the rejection reason.

    The model is loaded from `artifact_dir`. If that is not set, the first run trains a model and saves
    it in the output directory for later runs. Each output directory is pinned to one model, and any
    other is rejected. Each micro-batch writes its own partition of `estimates` and `rejected_requests`.
    """
    validated = checked_requests(
        stream_table(spark, data_dir, "estimate_requests"), scope
    )
    output = JobOutput.at(spark, output_dir)
    if artifact_dir is None:
        artifact_dir = output.path("estimates_model")
        if not has_artifacts(spark, artifact_dir):
            data = read_year_data(spark, data_dir, scope, processed_path)
            publish_model(data, lineup.frozen, artifact_dir, scope, no_evaluation)
    model, manifest = load_artifacts(spark, artifact_dir)
    _pin_model(output, manifest["model_id"])
    requests = once_per_request(validated, "outcome", *model.features)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            write_table(
                estimates_for(batch_df, model),
                output.path(f"estimates/batch_id={batch_id}"),
            )
            output.report_table(
                f"rejected_requests/batch_id={batch_id}", rejections_of(batch_df)
            )
        finally:
            batch_df.unpersist()

    with use_rocksdb_state_store(spark):
        run_available_now(
            requests.writeStream.foreachBatch(score_batch), output, "estimates"
        )
    sink_df = read_sink_table(output, "estimates", like=estimates_for(requests, model))
    return sink_df.select("request_id", "cep4", "estimate", "unseen_prefix")


def stream_error_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each model's monthly MAE, RMSE and R² in `error_monitor` as scores are logged."""
    metrics = monthly_accuracy(stream_table(spark, data_dir, "holdout_scores"))
    return write_snapshot(metrics, JobOutput.at(spark, output_dir), "error_monitor")
