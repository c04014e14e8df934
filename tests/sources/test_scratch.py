from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reelstats.sources.scratch import (
    materialize_and_aggregate,
    release_scratch,
    new_scratch_path,
)
from tests.support import assert_rows_equal, settings


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark, tmp_path):
    (tmp_path / "other-job").mkdir()
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            df, metrics = materialize_and_aggregate(spark.range(3), total=F.sum("id"))
            assert metrics == {"total": 3}
            assert_rows_equal(df, [(0,), (1,), (2,)])
            assert all(
                path.startswith(f"file://{tmp_path}/") for path in df.inputFiles()
            )
            release_scratch(spark)
    assert [path.name for path in tmp_path.iterdir()] == ["other-job"]


@pytest.mark.parametrize("master", ["yarn", "spark://master:7077"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(session, "step")
