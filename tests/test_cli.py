import json
from pathlib import Path

import pytest

from labloom.cli import JOBS, main, parse_command
from labloom.queries import lab
from labloom.sources.tables import Table
from tests.support import rows_of

EXAMPLE_CONFIG_PATH = str(Path(__file__).parents[1] / "examples" / "laboratory.json")
EXAMPLE_CONFIG = json.loads(Path(EXAMPLE_CONFIG_PATH).read_text())


def test_example_pipeline_runs_end_to_end(spark, space, small_dir, capsys):
    spark.sql("CREATE DATABASE raw")
    for name in ("blood_counts", "diagnoses"):
        spark.catalog.createTable(f"raw.{name}", lab.location(small_dir, name))

    def run_job(job: str, *args: str) -> str:
        main([job, "--config", EXAMPLE_CONFIG_PATH, *args])
        return capsys.readouterr().out.strip()

    samples_df = lab.read_samples(spark, small_dir, *lab.MEASURES)
    assert run_job("ingest", "at=2025-06-01") == str(samples_df.count())
    run_job("ingest", "--section", "ingest diagnoses")
    run_job("prepare-features")
    run_job("prepare-labels", "lineage=lab.label_lineage")
    lineage_tables = rows_of(spark.table("lab.label_lineage"), "table_name")
    assert lineage_tables == [("lab.labels",), ("lab.labels_quarantine",)]
    search_config = {**EXAMPLE_CONFIG["train"]["search"], "trials": 1}
    assert (
        run_job("train", f"search={json.dumps(search_config)}")
        == "count_classifier version 1"
    )
    run_job("serve")
    assert spark.table("lab.scores").count() == samples_df.dropna().count()
    assert set(rows_of(spark.table("lab.ingested_counts"), "load_ms")) == {
        (1748736000000,)
    }

    output_path = Table(spark, "lab.train_output").location()
    report_path = run_job(
        "audit",
        f"location={output_path}",
        f"report_folder={space.root}",
        "sensitive=lab_id",
    )
    assert set(rows_of(spark.read.parquet(f"{report_path}/verdicts"), "attribute")) == {
        ("lab_id",)
    }


@pytest.mark.parametrize("section", EXAMPLE_CONFIG)
def test_example_config_section_is_valid_for_its_job(section):
    _, settings = parse_command(
        [section.split()[0], "--config", EXAMPLE_CONFIG_PATH, "--section", section]
    )
    assert settings.keys() == EXAMPLE_CONFIG[section].keys()
    assert not any(isinstance(value, dict) for value in settings.values())


def test_stream_ingest_stops_after_processing_available_input(spark, space):
    spark.range(3).selectExpr("id AS key").write.json(space.folder("inbox"))
    source_config = {
        "location": space.folder("inbox"),
        "schema": "key bigint",
        "file_format": "json",
    }
    schedule_config = {"checkpoint": space.folder("progress")}
    settings = (
        f"inbox={json.dumps(source_config)}",
        f"schedule={json.dumps(schedule_config)}",
    )
    main(["stream-ingest", *settings, f"target={space.table('loaded')}", "keys=key"])
    assert rows_of(spark.table(space.table("loaded")), "key", "id") == [
        (0, 1),
        (1, 2),
        (2, 3),
    ]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["ingest", "source=a.b"], "target"),
        (["ingest", "source=a.b", "target=a.c", "keys=k", "colour=red"], "colour"),
        (["ingest", "a.b"], "name=value"),
        (["usage", "--config", EXAMPLE_CONFIG_PATH], "no section"),
    ],
)
def test_invalid_settings_are_reported_before_job_runs(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(arguments)
    assert complaint in capsys.readouterr().err


@pytest.mark.parametrize("job", JOBS)
def test_help_lists_job_settings(capsys, job):
    with pytest.raises(SystemExit):
        main([job, "--help"])
    assert "(required)" in capsys.readouterr().out
