from pathlib import Path
from types import SimpleNamespace

import pytest

from meterbook import folders
from meterbook.schemas import Table
from meterbook.session import create_local_df
from tests.support import to_multiset

ITEMS = Table(
    "marts",
    "items",
    {"id": "int", "n": "int", "part": "int"},
    ("part",),
    ("id", "part"),
)


@pytest.fixture
def items(spark):
    return lambda *rows: create_local_df(spark, rows, ITEMS.columns)


def test_materialized_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark, items):
    with folders.materialized(spark, items((1, 2, 3))) as materialized_df:
        file = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
        assert to_multiset(materialized_df) == {(1, 2, 3): 1}
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert file.parent.parent == Path(checkpoint_dir.removeprefix("file:"))
    assert not file.parent.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        _jvm=None,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.scratch_folder(fake_spark, "rows")
