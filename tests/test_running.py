"""Tests for the CLI and scratch directory resolution."""

from types import SimpleNamespace

import pytest

from phoneshelf import cli
from phoneshelf.sources.workspace import resolve_output_dir
from tests.support import assert_matches_reference_sql


def test_cli_saves_job_result(spark, small_dir, tmp_path):
    path = str(tmp_path / "result")
    cli.main(["top_designs", "--data-dir", small_dir, "--save", path])
    assert_matches_reference_sql(spark.read.parquet(path), small_dir, "top_designs")


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.get_jobs()) <= set(capsys.readouterr().out.split())


def make_fake_cluster_session(conf):
    """Return a stub SparkSession with a YARN master and the given configuration."""
    checkpoint_dir = conf.get("spark.checkpoint.dir")
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: checkpoint_dir
    )
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_output_dir_defaults_to_shared_checkpoint_dir_on_cluster():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs://shared/tmp"})
    first_dir, second_dir = (
        resolve_output_dir(session, None, "trial") for _ in range(2)
    )
    assert first_dir.startswith("hdfs://shared/tmp/trial-") and first_dir != second_dir


def test_resolve_output_dir_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
        resolve_output_dir(make_fake_cluster_session({}), None, "trial")
