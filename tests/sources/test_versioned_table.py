import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, pmod, raise_error, xxhash64

from shoptrail.functions.clock import DAY
from shoptrail.sources import versioned_table
from shoptrail.sources.versioned_table import MAX_PENDING_CHANGES, VersionedTable
from tests.shop import START_TIME, at, table
from tests.support import assert_rows_equal, list_parquet_files

SCHEMA = "key int, time timestamp, value int"


def open_table(spark, path, day_column=None, buckets=None):
    return VersionedTable(spark, str(path), SCHEMA, ["key"], day_column, buckets)


@pytest.mark.parametrize(
    "day_column, buckets", [(None, None), ("time", None), (None, 3)]
)
def test_upserts_and_deletes_match_dict_semantics(spark, tmp_path, day_column, buckets):
    rng, latest_by_key = random.Random(14), {}
    target_table = open_table(spark, tmp_path, day_column, buckets)
    for step in range(MAX_PENDING_CHANGES + 4):
        keys = rng.sample([None, *range(12)], 5) if step else range(20)
        rows = [
            (key, at(days=(key or 0) // 4), step, rng.random() < 0.3) for key in keys
        ]
        target_table.upsert(
            table(spark, f"{SCHEMA}, gone boolean", rows), {"step": step}, "gone"
        )
        latest_by_key |= {row[0]: row for row in rows}

    expected = [row[:3] for row in latest_by_key.values() if not row[3]]
    reopened_table = open_table(spark, tmp_path, day_column, buckets)
    assert_rows_equal(reopened_table.read(), expected)
    assert reopened_table.notes() == {"step": step}
    if day_column:
        third_day = int(at(days=2).timestamp()) // DAY
        assert_rows_equal(
            reopened_table.read_days({third_day}),
            [row for row in expected if row[1] == at(days=2)],
        )


def test_rewrites_only_buckets_over_change_threshold(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned_table, "MAX_PENDING_CHANGES", 1)
    df = table(spark, SCHEMA, [(key, START_TIME, 0) for key in range(400)])
    target_table = open_table(spark, tmp_path, buckets=4)
    target_table.replace(df)
    initial_files = set(target_table.read().inputFiles())
    is_changed = (pmod(xxhash64("key"), lit(4)) == 0) | (col("key") < 8)
    for value in (1, 2):
        target_table.upsert(df.filter(is_changed).withColumn("value", lit(value)))
    (rewritten_file,) = initial_files - set(target_table.read().inputFiles())
    assert "part=0" in rewritten_file
    assert_rows_equal(
        target_table.read(), df.withColumn("value", 2 * is_changed.cast("int"))
    )


def test_failed_write_or_validation_preserves_previous_version(spark, tmp_path):
    target_table = open_table(spark, tmp_path)
    df = table(spark, SCHEMA, [(1, START_TIME, 1)])
    target_table.replace(df, {"state": "good"})

    def fail_validation(written_df):
        raise ValueError(f"{written_df.count()} rows are too few")

    with pytest.raises(SparkRuntimeException):
        target_table.replace(
            target_table.read().withColumn("value", raise_error(lit("stopped")))
        )
    with pytest.raises(ValueError, match="0 rows"):
        target_table.replace(df.limit(0), check=fail_validation)
    assert_rows_equal(target_table.read(), df)
    assert target_table.notes() == {"state": "good"}


def test_deletes_old_versions_except_those_from_previous_runs(spark, tmp_path):
    df = table(spark, SCHEMA, [(1, START_TIME, 1)]).coalesce(1)
    open_table(spark, tmp_path).replace(df)
    previous_run_files = list_parquet_files(tmp_path)
    target_table = open_table(spark, tmp_path)
    for _ in range(5):
        target_table.replace(df)
    assert previous_run_files < list_parquet_files(tmp_path)
    assert len(list_parquet_files(tmp_path) - previous_run_files) == 2
