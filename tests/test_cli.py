"""Tests for the command-line interface."""

import logging
import re
from pathlib import Path

import pytest

from dialbook.cli import main
from dialbook.files import Location
from dialbook.jobs import JOBS
from dialbook.sinks.sheet import Sheet
from tests.support import assert_matches_sql


@pytest.fixture(autouse=True)
def isolated(spark, monkeypatch):
    for name in ("SOURCE", "TARGET", "AS_OF"):
        monkeypatch.delenv(f"DIALBOOK_{name}", raising=False)
    monkeypatch.setattr(logging.getLogger("dialbook"), "handlers", [])


def test_publish_reads_options_and_environment_variables(
    spark, small, tmp_path, target, monkeypatch
):
    monkeypatch.setenv("DIALBOOK_SOURCE", small)
    log_file = tmp_path / "logs" / "publish.log"
    assert (
        main(
            [
                "publish",
                "--target",
                target,
                "--as-of",
                "2025-02-28",
                "--log-file",
                str(log_file),
            ]
        )
        == 0
    )
    row_count = assert_matches_sql(
        Sheet(Location(spark, target)).read(), small, "contact_list_publish"
    )
    assert (
        f"Published {row_count} rows" in log_file.read_text()
        and "TIPO, ID, " in log_file.read_text()
    )


@pytest.mark.parametrize("command", [["publish"], ["run", "contact_rejects"]])
def test_error_lists_missing_settings(command, target, capsys):
    assert main([*command, "--target", target]) == 1
    assert re.search("missing setting: .*source, .*as-of", capsys.readouterr().err)
    assert not Path(target).exists()


def test_run_writes_output_using_given_rules_and_parameters(
    spark, small, tmp_path, target, capsys
):
    rules_file = tmp_path / "rules.toml"
    rules_file.write_text("as_of = 2025-02-28\nservice_topics = [8, 44]\n")
    args = [
        "run",
        "top_topics_per_plan",
        "--source",
        small,
        "--rules",
        str(rules_file),
        "--output",
        target,
    ]
    assert main([*args, "--set", "places=1"]) == 0
    assert main([*args, "--set", "plaices=1"]) == 1
    assert main(["folders", target]) == 0
    output_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert set(output_df.select("place", "topic_id").collect()) == {(1, 8), (1, 44)}


def test_jobs_are_listed_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)
