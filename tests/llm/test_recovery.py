"""Test that jobs return the same rows after repeatedly losing all shuffle and cached data."""

import pytest

import corpus_pipeline
from phoneshelf import llm
from tests.support import collect_rows

JOBS = [
    corpus_pipeline.run,
    llm.document_shards,
    llm.token_lengths,
    llm.nearest_embeddings,
]


def simulate_executor_loss(df):
    """Run the shuffles of ``df``, drop all shuffle outputs and cached blocks, and return ``df``."""
    df._jdf.queryExecution().toRdd()
    spark_env = df.sparkSession._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in list(df.sparkSession._jsc.getPersistentRDDs().values()):
        cached_rdd.unpersist(True)
    return df


@pytest.mark.parametrize("job", JOBS)
def test_job_recovers_from_executor_loss_around_each_checkpoint(
    spark, small_dir, monkeypatch, job
):
    baseline_df = job(spark, small_dir)
    expected = sorted(collect_rows(baseline_df))
    checkpoint = type(baseline_df).checkpoint

    def checkpoint_with_executor_loss(df):
        return simulate_executor_loss(checkpoint(simulate_executor_loss(df)))

    monkeypatch.setattr(type(baseline_df), "checkpoint", checkpoint_with_executor_loss)
    assert (
        expected
        and sorted(collect_rows(simulate_executor_loss(job(spark, small_dir))))
        == expected
    )
