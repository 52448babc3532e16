"""Tests for the command-line interface."""

import pytest

from pennytrail import cli
from tests.support import stored


def test_runs_job_with_options_and_writes_result(spark, small_dir, tmp_path):
    cli.main(
        [
            "top_micro_expenses",
            "--input",
            small_dir,
            "--output",
            str(tmp_path),
            "--option",
            "top=2",
        ]
    )
    ranks_df = (
        stored(spark, tmp_path, "results/top_micro_expenses")
        .select("rank_no")
        .distinct()
    )
    assert sorted(row["rank_no"] for row in ranks_df.collect()) == [1, 2]


def test_rejects_unknown_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["spend_summary", "--input", "anywhere", "--option", "top=2"])
    assert "spend_summary has no option top" in capsys.readouterr().err
