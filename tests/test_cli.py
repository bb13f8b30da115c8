"""Test the CLI end to end, from loading exported files to reporting on the stores."""

import json

import pytest

from prefmatch import cli
from prefmatch.plans.index import PLANS
from tests.builders import at, job, posting, profile, write_tables


@pytest.fixture
def command(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_cli(*args: object, status: int = 0) -> str:
        assert cli.main(list(map(str, args))) == status
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def folder(tmp_path) -> str:
    return write_tables(
        tmp_path, users_raw=[("u", profile())], jobs_clean=[job()], jobs_raw=[posting()]
    )


def test_queries_read_output_of_previous_run(command, folder):
    assert "Developer" in command("query", folder, "due_matches")
    assert (
        json.loads(command("run", folder, "--now", "2030-05-01T08:00"))["synced"] == 1
    )
    assert "2030-05-16" in command(
        "query", folder, "held_matches", "--now", "2030-05-02"
    )
    assert "Developer" in command("query", folder, "export_user_matches")
    command("snapshot", folder)
    report = command(
        "run", folder, "--now", "2030-05-03", "--cooldown", "experience_position=1"
    )
    assert (
        json.loads(report).items()
        >= {"updated": 1, "stored_rows": 1, "history_rows": 2}.items()
    )


def test_failed_run_reports_step_and_exits_nonzero(command, folder):
    report = json.loads(
        command("run", folder, "--users", f"{folder}/missing", status=1)
    )
    assert (report["outcome"], report["step"]) == ("failed", "open the inputs")


def test_repair_restores_match_from_history(command, folder, tmp_path):
    (tmp_path / "match_history.parquet").mkdir()
    write_tables(
        tmp_path / "match_history.parquet", match_history=[("u", "j", at("2024-01-01"))]
    )
    assert json.loads(command("repair", folder)) == {"repaired": 1}


def test_query_writes_output_and_uses_default_catalog(spark, command, folder):
    command("query", folder, "normalize_jobs", "--output", f"{folder}/result")
    assert spark.read.parquet(f"{folder}/result").first().domains == ["software"]


def test_loaded_jobs_can_be_streamed_through_the_cycle(command, folder, tmp_path):
    (tmp_path / "jobs.jsonl").write_text(
        f"{json.dumps(job('fresh'))}\n{json.dumps(job(None))}\n"
    )
    report = command("load", "jobs", tmp_path / "jobs.jsonl", tmp_path / "loaded")
    assert json.loads(report) == {"accepted": 1, "quarantined": 1}
    inbox = tmp_path / "loaded" / "table=accepted"
    assert "fresh" in command(
        "stream", folder, "cycles", "--inbox", inbox, "--state", tmp_path / "state"
    )


def test_run_reads_last_sent_table_streamed_from_history(command, folder, tmp_path):
    command("run", folder, "--now", "2030-05-01")
    assert "2030-05-01" in command(
        "stream", folder, "last_sent", "--state", tmp_path / "state"
    )
    report = command(
        "run", folder, "--now", "2030-05-02", "--last-sent", tmp_path / "state"
    )
    assert json.loads(report)["outcome"] == "empty"


def test_takeover_advance_and_erase_end_to_end(spark, command, folder, tmp_path):
    changes = [
        (1, "u", "delete", at("2030-05-02"), None),
        (2, "v", "create", at("2030-05-02"), profile()),
    ]
    write_tables(
        tmp_path, legacy_history=[("u", 7, at("2023-10-01"))], profile_changes=changes
    )
    assert (
        json.loads(command("takeover", folder, "--now", "2030-05-01"))["history_rows"]
        == 2
    )
    report = json.loads(
        command("advance", folder, "--state", tmp_path / "state", "--now", "2030-06-01")
    )
    assert report.items() >= {"synced": 1, "inserted": 1, "history_rows": 3}.items()
    command("erase", folder, tmp_path / "erased", "--output", tmp_path / "receipts")
    assert spark.read.parquet(f"{folder}/receipts").collect() == [
        ("u", "deleted", 1, 2, 1)
    ]


def test_list_shows_every_query_with_description(command):
    lines = command("list").splitlines()
    assert [line.split()[0] for line in lines] == list(PLANS)
    assert all(line.endswith(".") for line in lines)
