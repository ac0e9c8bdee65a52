"""Uncommitted output from a killed write must not become visible when the next write commits."""

import pytest

from shoptrail.sources.day_folder import DatePartitionedTable
from shoptrail.sources.tables import append_new_rows
from tests.shop import START_TIME, table
from tests.support import assert_rows_equal

SCHEMA = "key int, event_date date"


@pytest.fixture
def rows(spark):
    return table(spark, SCHEMA, [(1, START_TIME.date()), (2, None)])


@pytest.fixture
def finished_task(tmp_path):
    """Return the staging path where task output remains if the job is killed before committing."""
    return str(tmp_path / "_temporary" / "0" / "task_202501010000_0001_m_000099")


def test_append_new_rows_ignores_uncommitted_output(rows, finished_task, tmp_path):
    rows.write.parquet(finished_task)
    assert_rows_equal(append_new_rows(rows, str(tmp_path), ["key"]), rows)


def test_partitioned_append_ignores_uncommitted_output(
    spark, rows, finished_task, tmp_path
):
    rows.write.partitionBy("event_date").parquet(finished_task)
    partitioned_table = DatePartitionedTable(spark, str(tmp_path), SCHEMA)
    partitioned_table.append(rows)
    assert_rows_equal(partitioned_table.read_days(rows), rows)
