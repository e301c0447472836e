import json
from pathlib import Path

import pytest

from matchform.cli import build_parser, discover_jobs, main
from matchform.sources.log_files import read_csv, read_seasons


def test_every_job_prints_help(capsys):
    parser = build_parser()
    for job in discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job, "--help"])
        assert "--output-dir" in capsys.readouterr().out


def test_report_is_printed_or_written_to_output_dir(spark, sample_dir, out, capsys):
    main(["match_log_preview", "--data-dir", sample_dir])
    assert "log_id" in capsys.readouterr().out
    main(
        [
            "match_log_preview",
            "--data-dir",
            sample_dir,
            "--rows",
            "7",
            "--output-dir",
            out,
        ]
    )
    assert spark.read.parquet(f"{out}/match_log_preview.parquet").count() == 7
