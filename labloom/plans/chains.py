"""Pipelines for training (raw tables to a model) and serving (raw rows to predictions)."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import SparkSession

from labloom.models.search import Search
from labloom.plans.ingest import ingest
from labloom.plans.integrity import check_integrity
from labloom.plans.prepare import prepare_features, prepare_labels
from labloom.plans.score import score
from labloom.plans.train import TRAIN_OUTPUT_ROLE, TrainingSpec, train, tune
from labloom.session import run_concurrently
from labloom.sources.batches import DEFAULT_BATCH_SIZE
from labloom.sources.files import Report
from labloom.sources.lineage import Lineage, summarize


@dataclass(frozen=True)
class TrainingTables:
    """Table names for the training pipeline."""

    raw_features: str
    raw_labels: str
    ingested_features: str
    ingested_labels: str
    prepared_features: str
    prepared_labels: str
    train_output: str
    registry: str
    lineage: str


@dataclass(frozen=True)
class ServingTables:
    """Table names for the serving pipeline."""

    raw: str
    ingested: str
    prepared: str
    scores: str
    registry: str


def raw_to_model(
    spark: SparkSession,
    layers: TrainingTables,
    model_name: str,
    spec: TrainingSpec,
    statistics_of: Sequence[str],
    report_folder: str,
    run_id: str,
    at: datetime | None = None,
    *,
    search: Search | None = None,
    tuned: str | None = None,
    stop_before_training: bool = False,
) -> None:
    """Check, ingest and prepare both raw tables concurrently, then train and publish a model.

    Each stage reads the previous stage's output and, on completion, records its table in the
    lineage under ``run_id``. Reruns with the same id are idempotent: recorded stages are skipped
    and only one model version is published.

    ``search`` adds a hyperparameter search stage whose report supplies the training parameters.
    Alternatively, ``tuned`` may point to the report of an earlier search.
    """
    if search and tuned:
        raise ValueError("Give either a search or the report of one")
    lineage = Lineage(spark, layers.lineage, run_id)
    completed_stages = lineage.recorded_locations()
    at = at or datetime.now(UTC)
    keys = list(spec.keys)
    label_keys = [*keys, spec.label_time] if spec.label_time else keys

    def run_stage(role: str, job: Callable, *args) -> None:
        if role not in completed_stages:
            job(spark, *args, at, lineage=lineage)

    def run_ingest(role: str, source: str, target: str, row_keys: list[str]) -> None:
        run_stage(role, partial(ingest, role=role), source, target, row_keys)

    def run_feature_branch() -> None:
        run_ingest(
            "ingested_features", layers.raw_features, layers.ingested_features, keys
        )
        tables = layers.ingested_features, layers.prepared_features
        run_stage("prepared_features", prepare_features, *tables, keys, statistics_of)

    def run_label_branch() -> None:
        run_ingest(
            "ingested_labels", layers.raw_labels, layers.ingested_labels, label_keys
        )
        tables = layers.ingested_labels, layers.prepared_labels
        run_stage("prepared_labels", prepare_labels, *tables, label_keys, spec.label)

    def record_report(
        role: str, report: Report, section: str, key: list[str], *inputs: str
    ) -> None:
        df = report.read(section)
        lineage.append(
            summarize(df, role, role, key, location=report.location, inputs=inputs)
        )

    def run_integrity_check(role: str, raw_table: str) -> None:
        if role not in completed_stages:
            report = check_integrity(spark, raw_table, report_folder)
            record_report(
                role, report, "verdicts", ["check_name", "subject"], raw_table
            )

    checks = [
        partial(run_integrity_check, "feature_integrity", layers.raw_features),
        partial(run_integrity_check, "label_integrity", layers.raw_labels),
    ]
    run_concurrently(spark, [run_feature_branch, run_label_branch, *checks])
    prepared_tables = layers.prepared_features, layers.prepared_labels
    if search and not (tuned := completed_stages.get("search")):
        _, report = tune(spark, *prepared_tables, report_folder, spec, search)
        record_report("search", report, "summary", ["trial"], *prepared_tables)
        tuned = report.location
    if not stop_before_training:
        outputs = layers.train_output, layers.registry, model_name
        run_stage(
            TRAIN_OUTPUT_ROLE,
            partial(train, tuned=tuned),
            *prepared_tables,
            *outputs,
            spec,
        )


def serving_cycle(
    spark: SparkSession,
    layers: ServingTables,
    model_name: str,
    keys: Sequence[str],
    statistics_of: Sequence[str],
    at: datetime | None = None,
    *,
    required: Sequence[str] = (),
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> None:
    """Ingest, prepare and score all pending rows.

    The three jobs share only their tables and keep their own cursors, so they can also run on
    separate schedules. A newly published model scores new rows only.
    """
    batch_options = {"batch_size": batch_size, "max_batches": None}
    ingest(spark, layers.raw, layers.ingested, keys, at)
    prepare_features(
        spark,
        layers.ingested,
        layers.prepared,
        keys,
        statistics_of,
        at,
        **batch_options,
    )
    model_ref = layers.registry, model_name
    score(
        spark,
        layers.prepared,
        layers.scores,
        keys,
        *model_ref,
        at,
        required=required,
        **batch_options,
    )
