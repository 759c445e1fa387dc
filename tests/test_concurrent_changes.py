"""Tests that concurrent writes all commit unless they conflict on the same rows."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial
from threading import Barrier

import pytest

from meterbook import folders
from meterbook.schemas import Table
from meterbook.session import create_local_df

ITEMS = Table("marts", "items", {"n": "int", "part": "int"}, ("part",))
NOW = datetime(2025, 6, 15)


@pytest.fixture
def items(spark):
    return lambda *rows: create_local_df(spark, rows, ITEMS.columns).coalesce(1)


def test_exactly_one_concurrent_create_if_absent_succeeds(spark, tmp_path):
    barrier = Barrier(8)

    def try_create(name, writer_id):
        barrier.wait(60)
        return folders.create_file_if_absent(
            spark, f"{tmp_path}/{name}", bytes([writer_id])
        )

    with ThreadPoolExecutor(8) as pool:
        for name in map(str, range(30)):
            results = list(pool.map(partial(try_create, name), range(8)))
            assert sum(results) == 1
            assert folders.read_bytes(spark, f"{tmp_path}/{name}") == bytes(
                [results.index(True)]
            )
    assert len(list(tmp_path.iterdir())) == 30
