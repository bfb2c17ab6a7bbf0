"""Helpers shared by the tests."""

from __future__ import annotations

import os


def data_dir(scale: str) -> str:
    """A table folder (sf0.001, sf0.01, sf0.1, odd) below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def lines_df(spark, shards: dict[int, list[str]]):
    """A corpus_lines table built from literal shard texts."""
    rows = [(s, i, line) for s, ls in shards.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "shard INT, line_no BIGINT, line STRING")
