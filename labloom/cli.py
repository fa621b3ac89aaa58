"""Run one job. Its settings are the arguments of its function, from a file or as name=value."""

import argparse
import dataclasses
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from labloom.plans.audit import audit_fairness
from labloom.plans.chains import raw_to_model, serving_cycle
from labloom.plans.clean import clean_features
from labloom.plans.deploy import publish_best_run, score_with_best_run
from labloom.plans.ingest import ingest
from labloom.plans.integrity import check_integrity
from labloom.plans.mitigate import mitigate_bias, train_mitigated_models
from labloom.plans.prepare import prepare_features, prepare_labels
from labloom.plans.score import score
from labloom.plans.train import train, tune
from labloom.plans.usage import report_usage
from labloom.session import build_session
from labloom.sources.files import Report
from labloom.sources.lineage import Lineage
from labloom.sources.registry import ModelVersion
from labloom.streaming.ingest import stream_ingest, stream_upsert_labels
from labloom.streaming.monitoring import stream_group_rates, stream_scores_with_labels
from labloom.streaming.scoring import stream_scores

JOBS: Mapping[str, Callable] = {
    "ingest": ingest,
    "check": check_integrity,
    "clean": clean_features,
    "prepare-features": prepare_features,
    "prepare-labels": prepare_labels,
    "tune": tune,
    "train": train,
    "score": score,
    "audit": audit_fairness,
    "mitigate": mitigate_bias,
    "train-mitigated": train_mitigated_models,
    "score-run": score_with_best_run,
    "publish-run": publish_best_run,
    "usage": report_usage,
    "raw-to-model": raw_to_model,
    "serve": serving_cycle,
    "stream-ingest": stream_ingest,
    "stream-labels": stream_upsert_labels,
    "stream-scores": stream_scores,
    "stream-pairs": stream_scores_with_labels,
    "stream-rates": stream_group_rates,
}


def main(argv: Sequence[str] | None = None) -> None:
    job, settings = parse_command(argv)
    spark = SparkSession.getActiveSession() or build_session(f"labloom {job.__name__}")
    if "lineage" in settings:
        settings["lineage"] = Lineage(spark, settings["lineage"])
    result = job(spark, **settings)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        print(_describe(result))


def parse_command(argv: Sequence[str] | None) -> tuple[Callable, dict[str, Any]]:
    """Return the job and its arguments, validated before a Spark session is started."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    try:
        settings = _coerce_settings(job, _parse_settings(args))
        inspect.signature(job).bind(None, **settings)
    except (OSError, TypeError, ValueError) as error:
        parser.error(f"{args.job}: {error}")
    return job, settings


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="labloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        job_parser = subparsers.add_parser(
            name,
            help=description.split(". ")[0].splitlines()[0].rstrip("."),
            description=description,
            epilog=_format_job_settings(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        job_parser.add_argument(
            "--config", type=Path, help="a JSON file with a section per job"
        )
        job_parser.add_argument(
            "--section", help="the section to use (default: the job's name)"
        )
        job_parser.add_argument(
            "overrides", nargs="*", metavar="name=value", help="JSON or text"
        )
    return parser


def _format_job_settings(job: Callable) -> str:
    _, *parameters = inspect.signature(job).parameters.values()
    lines = (
        f"  {p.name}{' (required)' if p.default is p.empty else ''}" for p in parameters
    )
    return "\n".join(["settings:", *lines])


def _parse_settings(args: argparse.Namespace) -> dict[str, Any]:
    settings = {}
    if args.config:
        sections = json.loads(args.config.read_text())
        section = args.section or args.job
        if section not in sections:
            raise ValueError(f"{args.config} has no section {section!r}")
        settings = sections[section]
    for override in args.overrides:
        name, separator, raw_value = override.partition("=")
        if not separator:
            raise ValueError(f"{override!r} is not of the form name=value")
        try:
            settings[name] = json.loads(raw_value)
        except json.JSONDecodeError:
            settings[name] = raw_value
    return settings


def _coerce_settings(target: Callable, settings: Mapping[str, Any]) -> dict[str, Any]:
    """Coerce JSON values to the parameter types declared by ``target``."""
    hints = get_type_hints(target)
    return {
        name: _coerce_value(hints.get(name), value) for name, value in settings.items()
    }


def _coerce_value(hint: Any, value: Any) -> Any:
    for candidate in get_args(hint) if isinstance(hint, UnionType) else [hint]:
        if isinstance(value, dict) and dataclasses.is_dataclass(candidate):
            return candidate(**_coerce_settings(candidate, value))
        if isinstance(value, dict) and get_origin(candidate) is Mapping:
            return {
                key: _coerce_value(get_args(candidate)[1], item)
                for key, item in value.items()
            }
        if isinstance(value, str) and candidate is datetime:
            return datetime.fromisoformat(value)
        if isinstance(value, str) and get_origin(candidate) is Sequence:
            return value.split(",")
    return str(value) if hint is str else value


def _describe(result: Any) -> str:
    if isinstance(result, tuple):
        return "\n".join(map(_describe, result))
    if isinstance(result, Report):
        return result.location
    if isinstance(result, ModelVersion):
        return f"{result.name} version {result.number}"
    return str(result)
