import re
from pathlib import Path

import pytest

from faultledger.cli import main
from faultledger.plans.catalog import get_all_queries
from faultledger.streaming import scorecards
from tests.support.records import publish, write_parquet
from tests.support.worked_example import EXAMPLE_RECORDS


@pytest.fixture
def published(tmp_path):
    return publish(tmp_path / "published", {"interruptions": EXAMPLE_RECORDS})


@pytest.fixture
def run(spark, capsys):
    def run_command(command, status=0):
        assert main(command.split()) == status
        captured = capsys.readouterr()
        return captured.out + captured.err

    return run_command


def test_pipeline_runs_from_ingest_to_dashboard(run, lake, published):
    source_args = " ".join(
        f"--source {name}={published}/{name}.parquet"
        for name in ("interruptions", "disclosures")
    )
    run(f"ingest --lake {lake.root} {source_args} --day 2026-06-09")
    assert "duplicates_removed" in run(f"silver --lake {lake.root}")
    assert lake.silver("quarantine").snapshot().read().count() == 4
    assert "2026-06-09" in run(f"backfill --lake {lake.root}")
    assert "2024-03" in run(f"gold --lake {lake.root} --year 2024")
    assert "leading cause of faults is Vegetation" in run(
        f"report dashboard --lake {lake.root}"
    )
    assert "Planned Shutdown" in run(f"report raw --lake {lake.root}")
    assert "monthly_trend" in run(
        f"refresh --lake {lake.root} {source_args} --day 2026-06-09"
    )


def test_overlapping_releases_merge_into_one_snapshot_unless_all_are_rejected(
    run, lake, tmp_path
):
    early_path = write_parquet(tmp_path / "early", EXAMPLE_RECORDS[:12])
    late_path = write_parquet(tmp_path / "late", EXAMPLE_RECORDS[10:])
    invalid_path = write_parquet(tmp_path / "broken", EXAMPLE_RECORDS, "edb string")
    run(
        f"releases --lake {lake.root} --source early={early_path} --source broken={invalid_path} --source late={late_path}"
    )
    assert "every release was refused" in run(
        f"releases --lake {lake.root} --source broken={invalid_path}", status=1
    )
    run(f"backfill --lake {lake.root}")
    assert [
        layer.snapshot().read().count() for layer in (lake.bronze(), lake.silver())
    ] == [18, 11]


def test_query_accepts_parameters_as_cli_options(run, spark, published, tmp_path):
    run(f"query top_raw_causes --data {published} --count 1 --output {tmp_path}/top")
    assert [tuple(row) for row in spark.read.parquet(f"{tmp_path}/top").collect()] == [
        ("Trees", 6, 1)
    ]


def test_streams_can_be_chained(run, lake, published):
    run(f"stream silver --lake {lake.root} --inbox {published}/interruptions.parquet")
    run(f"stream trend --lake {lake.root}")
    assert scorecards.trend_table(lake).read().count() == 3


def test_errors_print_message_and_return_nonzero_exit_code(run, lake, tmp_path):
    assert "no finished snapshot" in run(f"gold --lake {lake.root}", status=1)
    assert "could not land" in run(
        f"ingest --lake {lake.root} --source outages={tmp_path}/absent", status=1
    )


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "company_performance" in capsys.readouterr().out


def test_docs_match_query_catalog():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    assert re.findall(r"^\| `(\w+)`", docs_text, re.MULTILINE) == list(
        get_all_queries()
    )
