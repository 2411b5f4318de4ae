"""Running, stopping and resuming stages."""

import pytest

from tallyweir import cli
from tallyweir.jobs.stages import Stage, StagedRun
from tallyweir.plans import sql
from tallyweir.sources.warehouse import Warehouse


@pytest.fixture
def calls():
    return []


@pytest.fixture
def stage(spark, calls):
    def build(name, failures=0, error=RuntimeError, **settings):
        def run():
            calls.append(name)
            if calls.count(name) <= failures:
                raise error("broken")
            return spark.range(3)

        run.__name__ = name
        return Stage(run, **settings)

    return build


def test_the_run_goes_on_after_an_optional_failure(warehouse, stage, calls):
    outcomes = StagedRun(
        [stage("a", failures=9, optional=True), stage("b", failures=2)], warehouse
    ).run()
    assert [(o.status, o.row_count, o.error) for o in outcomes] == [
        ("failed", None, "RuntimeError: broken"),
        ("success", 3, None),
    ]
    assert calls == ["a"] * 3 + ["b"] * 3
    assert warehouse.read_document("run_status")["overall"] == "success"


def test_a_required_failure_skips_the_rest(warehouse, stage, calls):
    outcomes = StagedRun(
        [stage("a", failures=1, retries=0), stage("b")], warehouse
    ).run()
    assert (outcomes[1].status, outcomes[1].error, calls) == (
        "skipped",
        "upstream stage failed",
        ["a"],
    )
    assert warehouse.read_document("run_status")["overall"] == "failed"


def test_a_stopped_run_resumes_where_it_stopped(warehouse, stage, calls):
    run = StagedRun(
        [stage("a"), stage("b", failures=1, error=KeyboardInterrupt), stage("c")],
        warehouse,
    )
    with pytest.raises(KeyboardInterrupt):
        run.run()
    assert warehouse.read_document("run_status")["overall"] == "incomplete"
    run.resume()
    assert calls == ["a", "b", "b", "c"]
    assert [outcome.status for outcome in run.stored_outcomes()] == ["success"] * 3


def test_stages_are_chosen_by_number_or_name(warehouse, stage, calls):
    run = StagedRun([stage("a"), stage("b"), stage("c")], warehouse)
    run.run(start=3)
    run.run(only="b")
    assert calls == ["c", "b"]
    with pytest.raises(ValueError, match="unknown stage 'x'"):
        run.run(only="x")


def test_the_command_line_fails_when_a_required_stage_does(spark, tmp_path, warehouse):
    arguments = ["run", "--data", str(tmp_path / "nothing"), "--output", warehouse.root]
    assert cli.main(arguments) == 1
    with pytest.raises(SystemExit, match="unknown stage"):
        cli.main([*arguments, "--only", "nothing"])


def test_the_command_line_lists_runs_and_stores_queries(
    spark, data_dir, warehouse, capsys
):
    assert cli.main(["list"]) == 0
    assert (
        cli.main(
            ["query", "savings_monthly", "--data", data_dir, "--output", warehouse.root]
        )
        == 0
    )
    assert cli.main(["status", "--output", warehouse.root]) == 0
    assert "net_savings" in capsys.readouterr().out
    assert (
        spark.read.parquet(
            Warehouse(spark, f"{warehouse.root}/results").path("savings_monthly")
        ).count()
        > 0
    )
