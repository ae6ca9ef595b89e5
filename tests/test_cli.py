import pytest

from recordloom import cli
from recordloom.catalog import all_jobs


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args: str) -> str:
        cli.main(args)
        return capsys.readouterr().out

    return run_cli


def test_every_job_is_listed_and_described(run):
    assert [line.split()[0] for line in run("list").splitlines()] == list(all_jobs())
    assert "limit = 100" in run("describe", "telemetry_latest_records")


def test_run_job_and_inspect_output(run, spark, tiny, output, tmp_path):
    result_path = str(tmp_path / "result")
    run(
        "run",
        "comm_retention",
        "--source",
        tiny,
        "--output",
        output,
        "--set",
        "days=0",
        "--save",
        result_path,
    )
    assert spark.read.parquet(result_path).filter("expired_rows > 0").count() > 0
    assert run("tables", output).split() == ["daily_counts", "intake", "messages"]
    assert run("unused", output).split() == []
    stdout = run(
        "find",
        "claims",
        "--source",
        tiny,
        "--where",
        "claim_type=Dental",
        "--fields",
        "claim_type",
    )
    assert "Dental" in stdout and "Medical" not in stdout


def test_options_are_parsed_as_json_unless_string_typed():
    jobs = all_jobs()
    assert cli.parse_job_options(
        jobs["member_person_search"], ["zipcode=12345", "last_name=null"]
    ) == {
        "zipcode": "12345",
        "last_name": None,
    }
    assert cli.parse_job_options(
        jobs["telemetry_latest_records"], ['devices=["1"]', "limit=5"]
    ) == {
        "devices": ["1"],
        "limit": 5,
    }


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_job"],
        ["claim_timeline", "--set", "spark=1"],
        ["claim_timeline", "--every", "1 second"],
    ],
)
def test_invalid_arguments_exit_with_error_message(run, arguments):
    with pytest.raises(SystemExit, match="no job|no option"):
        run("run", *arguments, "--source", "unused")
