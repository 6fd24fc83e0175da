"""Tests for running a corpus plan by name from the command line."""

from reeltally.llm.__main__ import main


def test_cli_writes_plan_output(spark, sample_dir, sample_rows, tmp_path):
    output_path = str(tmp_path / "secrets")
    main(["secret_spans", "--data", sample_dir, "--output", output_path])
    assert spark.read.parquet(output_path).count() == len(sample_rows)
