import time
from pathlib import Path
from types import SimpleNamespace

import pytest

from foldwise import runtime


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (
        runtime.new_scratch_path(spark, "trial") for _ in range(2)
    )
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_shared_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_collect_summary_raises_when_row_limit_is_exceeded(spark):
    assert len(runtime.collect_summary(spark.range(3), "ids", limit=3)) == 3
    with pytest.raises(ValueError, match="more than 3 ids"):
        runtime.collect_summary(spark.range(4), "ids", limit=3)


def test_map_concurrently_preserves_order_and_local_properties(spark):
    sc = spark.sparkContext

    def get_count_and_team(n):
        return spark.range(n).count(), sc.getLocalProperty("team")

    sc.setLocalProperty("team", "sky")
    try:
        results = runtime.map_concurrently(spark, get_count_and_team, [3, 1])
    finally:
        sc.setLocalProperty("team", None)
    assert results == [(3, "sky"), (1, "sky")]


def test_jobs_are_cancelled_at_the_deadline(spark):
    actions = {
        "quick": lambda: 1,
        "endless": spark.range(0, 10**15, 1, 1).filter("hash(id) = id").count,
    }
    assert runtime.run_with_deadline(spark, actions, time.monotonic() + 0.5) == {
        "quick": 1
    }
    assert runtime.run_with_deadline(spark, actions, time.monotonic() - 1) == {}


def test_delete_checkpoint_removes_only_its_own_files(spark):
    retained_df = runtime.checkpoint(spark.range(3))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*/rdd-*"))
    runtime.delete_checkpoint(runtime.checkpoint(retained_df.filter("id > 0")))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) == paths_before and retained_df.count() == 3
    )
