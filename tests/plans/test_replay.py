"""Tests for replaying the archive to topics. All events are synthetic."""

import pytest
from pyspark.errors import AnalysisException
from shoptrail.plans.ingest.publishing import replay_archive_to_topics
from shoptrail.schemas import PURCHASE, VIEW
from shoptrail.sources.files import Folder
from shoptrail.sources.topics import FolderTopics
from tests.shop import event, to_archive_rows, write_tables
from tests.support import assert_rows_equal

ROUTED_TOPIC_ROWS = [("shop-view",), ("shop-purchase",)] * 2 + [("shop-purchase",)]


@pytest.fixture
def shop(tmp_path):
    views = [event(VIEW, event=name) for name in ("view", "purchase", "View", "", None)]
    return write_tables(
        tmp_path / "data",
        view_events=to_archive_rows(views) * 2,
        purchase_events=to_archive_rows([event(PURCHASE), {}]),
    )


def test_replay_temporarily_enables_concurrent_writers_to_avoid_sorting(
    spark, shop, monkeypatch
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    monkeypatch.setattr(
        FolderTopics,
        "publish",
        lambda *_: writer_limits.append(spark.conf.get(config_key)),
    )
    replay_archive_to_topics(spark, shop)
    assert int(*writer_limits) > 3
    assert spark.conf.get(config_key, None) is None


def test_replay_rejects_existing_output_before_publishing(spark, shop, tmp_path):
    replay_archive_to_topics(spark, shop, str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        replay_archive_to_topics(spark, shop, str(tmp_path))
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/topics").select("topic"), ROUTED_TOPIC_ROWS
    )


def test_topics_exclude_messages_withheld_by_interrupted_run(
    spark, shop, tmp_path, monkeypatch
):
    monkeypatch.setattr(Folder, "release_child", lambda *_: None)
    replay_archive_to_topics(spark, shop, str(tmp_path))
    assert_rows_equal(
        FolderTopics(spark, f"{tmp_path}/topics").read().select("topic"),
        ROUTED_TOPIC_ROWS,
    )
