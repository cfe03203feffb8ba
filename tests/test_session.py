from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from wickworks.session import (
    ScratchDirectory,
    materialize_with_metric,
    resolve_output_dir,
    get_checkpoint_dir,
)


def mock_cluster_session(conf: dict) -> SimpleNamespace:
    """Return a mock SparkSession for a YARN cluster."""
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    assert (
        get_checkpoint_dir(mock_cluster_session({"spark.checkpoint.dir": "/shared/"}))
        == "/shared/"
    )
    get_checkpoint_dir(spark)
    assert resolve_output_dir(spark).startswith(
        f"{get_checkpoint_dir(spark)}/wickworks-"
    )


def test_scratch_directory_removes_only_its_own_path(spark):
    first = ScratchDirectory(spark)
    second = ScratchDirectory(spark)
    first.remove()
    assert [
        Path(directory.path.removeprefix("file:")).exists()
        for directory in (first, second)
    ] == [False, True]


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_output_dir(mock_cluster_session({}))


@pytest.mark.parametrize("size", [0, 1000])
def test_materialize_with_metric_counts_each_row_once(spark, size):
    materialized_df, count = materialize_with_metric(
        spark.range(size).repartition(4), F.count("id")
    )
    assert count == materialized_df.count() == size
