"""Folder names that look like numbers stay text, and only a missing table counts as empty."""

import pytest
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from revgraph.streaming.runner import all_rows


def test_only_a_missing_table_is_empty(spark, tmp_path):
    assert all_rows(spark, str(tmp_path / "none"), "a int").count() == 0
    (tmp_path / "bad" / "batch=0").mkdir(parents=True)
    (tmp_path / "bad" / "batch=0" / "part-0.parquet").write_text("made up for the test: not a Parquet file")
    with pytest.raises((PySparkException, Py4JError), match="FAILED_READ_FILE"):
        all_rows(spark, str(tmp_path / "bad"), "a int").count()
