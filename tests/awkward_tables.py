"""The smallest test tables, extended with edge-case rows. All added values are synthetic."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from labloom.queries.lab import CLASSIFIER_NAME, MEASURES

NAN, INFINITY = float("nan"), float("inf")
BASE_TIMESTAMP = datetime(2024, 5, 31, 23, 30, tzinfo=UTC)
PERIOD_END = datetime(2024, 11, 1, tzinfo=UTC)
READINGS = (
    7.0,
    30.0,
    61.0,
    2.1,
    4.2,
    4.5,
    12.8,
    38.4,
    87.8,
    29.2,
    33.1,
    255.0,
    12.7,
    0.25,
)
TABLES_WITHOUT_DUPLICATES = ("experiment_runs", "model_versions")

EDGE_CASE_DATES = (
    *(
        "03-04-2024",
        "25-06-2024",
        "6-5-2024",
        "6/5/2024",
        "06/25/99",
        "25.06.2024",
        "2024-25-06",
    ),
    *(
        "02-30-2024",
        "29-02-2023",
        "01-01-0000",
        "01-01-0001",
        " 03-04-2024",
        "03-04-2024\n",
    ),
    *("2024-06-25 10:00", "٠٣-٠٤-٢٠٢٤", "", None),
)
EDGE_CASE_TEXTS = (
    *(
        "",
        " ",
        "NULL",
        " null ",
        "\tnull",
        "N/A",
        "nan",
        "?!",
        "f",
        "Female",
        "(missing)",
    ),
    *("café", "café", "CAFE", "～", "\U0001f9ea", "東", "it's ${x} \\"),
    *(".5", "5.", "5e-1", " +3 ", "2,5", "1e", ".", "7\n", "x" * 20_000, None),
)
TASK_END = '{"Event":"SparkListenerTaskEnd","Task Metrics":%s}'
LOG_LINES = (
    TASK_END
    % '{"Executor CPU Time":"5","Peak Execution Memory":1.5,"Disk Bytes Spilled":3}',
    TASK_END % '{"Executor CPU Time":9000000000000000000}',
    TASK_END
    % '{"Executor CPU Time":9000000000000000000,"Memory Bytes Spilled":{"a":1}}',
    TASK_END % "[1]",
    TASK_END % "null",
    TASK_END % "{}" + " trailing",
    TASK_END % "{}" + ',{"seal":1}]',
    "[" + TASK_END % "{}" + "]",
    "{'Event':'SparkListenerTaskEnd'}",
    *('{"Event":"SparkListenerTaskEnd"', " {} ", "5", "null", "", None),
)


def write_edge_case_tables(source_dir: str, output_dir: Path) -> None:
    """Add edge-case rows and, where allowed, duplicate one until it is a third of its table."""
    for name, build_rows in _EDGE_CASE_BUILDERS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        edge_rows = build_rows(rows[0])
        rows += edge_rows + [edge_rows[0]] * (
            0 if name in TABLES_WITHOUT_DUPLICATES else len(rows) // 2
        )
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    nodes = pq.read_table(f"{source_dir}/tree_nodes.parquet")
    pq.write_table(nodes.sort_by("leaf_value"), output_dir / "tree_nodes.parquet")


def _build_rows_with_ids(
    id_column: str, base: dict, overrides: list[dict]
) -> list[dict]:
    return [
        {**base, id_column: row_id, **override}
        for row_id, override in enumerate(overrides)
    ]


def _build_blood_counts(first: dict) -> list[dict]:
    overrides = [
        {},
        dict.fromkeys(MEASURES),
        dict.fromkeys(MEASURES, NAN),
        {"wbc": NAN, "hgb": 25.0, "age_years": -0.0},
        {"rbc": None, "hgb": 25.000001, "age_years": NAN},
        {"plt": 1e6, "wbc": 4e4},
        {"sample_id": -(2**63)},
        {"sample_id": 2**63 - 1},
        {"received_at": PERIOD_END + timedelta(microseconds=999)},
        {"received_at": PERIOD_END + timedelta(microseconds=1000)},
        *({"drawn_on": text} for text in EDGE_CASE_DATES),
        *(
            dict.fromkeys(("sex", "ward", "tube_ml", "remark"), text)
            for text in EDGE_CASE_TEXTS
        ),
    ]
    base = {
        **first,
        **dict(zip(MEASURES, READINGS, strict=True)),
        "received_at": BASE_TIMESTAMP,
    }
    return _build_rows_with_ids("sample_id", base, overrides)


def _build_diagnoses(_: dict) -> list[dict]:
    histories = {
        0: ["iron_low", "", None],
        1: [None],
        5: ["Zebra"],
        8: ["～"],
        9: ["\U0001f9ea"],
    }
    return [
        {
            "sample_id": sample_id,
            "diagnosis": text,
            "diagnosed_at": BASE_TIMESTAMP + timedelta(microseconds=i),
        }
        for sample_id, diagnoses in histories.items()
        for i, text in enumerate(diagnoses)
    ]


def _build_scored_cases(first: dict) -> list[dict]:
    overrides = [
        {"dataset_type": "test"},
        {"sex": "X", "age_band": None, "payer": "", "lab_id": None, "true_code": 0.0},
        {"sex": "X", "age_band": "", "payer": "\U0001f9ea", "predicted_code": 0.0},
        {"sex": "f", "payer": "(missing)", "dataset_type": "test", "ferritin": NAN},
        {"ferritin": None, "ferritin_estimate": NAN, "probability": [1.0, *[0.0] * 6]},
    ]
    return _build_rows_with_ids(
        "case_id",
        {**first, "dataset_type": "train", "scored_at": BASE_TIMESTAMP},
        overrides,
    )


def _build_tuning_trials(first: dict) -> list[dict]:
    losses = [
        None,
        NAN,
        INFINITY,
        -INFINITY,
        -0.5,
        -0.49996,
        0.0,
        *[-0.4] * 8,
        -0.9,
        *[-0.1] * 150,
    ]
    overrides = [
        *({"search_id": 1, "loss": loss} for loss in losses),
        *(
            {"search_id": 2, "loss": None, "status": "fail", "metrics": None}
            for _ in range(11)
        ),
        {"search_id": 2, "loss": -0.7},
        {"search_id": 3, "primary_metric": "F1", "hyper_parameters": None},
        {"search_id": 4, "primary_metric": "f1", "metrics": {"f1": NAN}},
    ]
    return _build_rows_with_ids(
        "trial_id", {**first, "status": "ok", "started_at": BASE_TIMESTAMP}, overrides
    )


def _build_experiment_runs(first: dict) -> list[dict]:
    overrides = [
        {"tags": None},
        {"metrics": None},
        {"tags": [("data_experiment", None)]},
        {"metrics": [("f1_score", NAN), ("group_fpr", NAN)]},
        {"metrics": [("f1_score", 0.0), ("group_fpr", 0.0)]},
        *({} for _ in range(150)),
    ]
    base = {
        **first,
        "tags": [("data_experiment", "Tied ")],
        "metrics": [("f1_score", 0.5), ("group_fpr", 0.1), ("rest_fpr", NAN)],
    }
    return [
        {**row, "run_id": str(row["run_id"])}
        for row in _build_rows_with_ids("run_id", base, overrides)
    ]


def _build_task_logs(_: dict) -> list[dict]:
    lines = _build_rows_with_ids(
        "line_no", {"job_run_id": 1}, [{"log_line": line} for line in LOG_LINES]
    )
    return [*lines, {"job_run_id": 2, "line_no": 0, "log_line": None}]


def _build_model_versions(first: dict) -> list[dict]:
    """Build a two-feature classifier with the highest version number but the oldest timestamp."""
    model = {
        "feature_names": ["std_wbc_rbc", "hgb"],
        "classes": ["iron_low", "it's ${unknown}", "unremarkable"],
        "intercepts": [11.05, -9.0, 0.0],
        "weights": [[0.0, -1.0], [1.0, 0.0], [0.0, 0.0]],
    }
    metadata = {
        "version_id": 0,
        "model_name": CLASSIFIER_NAME,
        "version_no": 99,
        "kind": "logistic",
    }
    return [
        {**first, **metadata, **model, "created_at": datetime(2020, 1, 1, tzinfo=UTC)}
    ]


_EDGE_CASE_BUILDERS = {
    "blood_counts": _build_blood_counts,
    "diagnoses": _build_diagnoses,
    "scored_cases": _build_scored_cases,
    "tuning_trials": _build_tuning_trials,
    "experiment_runs": _build_experiment_runs,
    "task_logs": _build_task_logs,
    "model_versions": _build_model_versions,
}
