"""Fault tolerance tests: results must not depend on executor-local state."""

import pytest

from foldwise.llm import queries
from foldwise.llm.spelling import group_spellings, extract_words
from tests.support import collect_sorted_rows


def simulate_executor_loss(spark, monkeypatch) -> None:
    """Patch checkpoint and collect to drop all shuffle outputs and cached blocks before their final stage."""
    spark_env = getattr(spark._jvm, "org.apache.spark.SparkEnv").get()
    df_class = type(spark.range(0))

    def inject_executor_loss(action):
        def wrapper(df):
            df._jdf.queryExecution().executedPlan().execute()
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in spark._jsc.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, True)
            return action(df)

        return wrapper

    for name in ("checkpoint", "collect"):
        monkeypatch.setattr(
            df_class, name, inject_executor_loss(getattr(df_class, name))
        )


def test_executor_loss_recomputes_completed_tasks(spark, monkeypatch):
    task_runs = spark.sparkContext.accumulator(0)

    def count_task_runs(batches):
        task_runs.add(1)
        yield from batches

    simulate_executor_loss(spark, monkeypatch)
    assert (
        len(
            spark.range(5, numPartitions=2)
            .mapInArrow(count_task_runs, "id BIGINT")
            .distinct()
            .collect()
        )
        == 5
    )
    assert task_runs.value == 4


def spellings(spark, data_dir: str):
    return group_spellings(
        extract_words(queries.read_table(spark, data_dir, "documents"))
    )


@pytest.mark.parametrize(
    "job",
    [
        queries.quality_scores,
        queries.personal_data,
        queries.balanced_shards,
        queries.simhash_classes,
        queries.token_digests,
        queries.deduplicated_lines,
        queries.whitened_embeddings,
        spellings,
    ],
)
def test_job_output_is_unchanged_after_executor_loss(
    scattered, tiny_dir, monkeypatch, job
):
    baseline = collect_sorted_rows(job(scattered, tiny_dir))
    simulate_executor_loss(scattered, monkeypatch)
    assert collect_sorted_rows(job(scattered, tiny_dir)) == baseline
