"""Test which data archive appends read and how they assign ids. All events are synthetic."""

import pytest

from shoptrail.operators import ordering
from shoptrail.plans.inputs import create_stored_feed
from shoptrail.schemas import MESSAGE_KEYS, TABLE_SCHEMAS, VIEW
from shoptrail.settings import ROWS_PER_TASK, overridden
from shoptrail.sources.tables import empty_table, read_events
from shoptrail.streaming.archiving import EventArchive
from shoptrail.streaming.running import supervise
from tests.shop import add_parquet_file, event, messages, to_archive_rows, write_tables
from tests.support import assert_rows_equal, list_parquet_files


def copy_archive(spark, data_dir, archive_dir):
    archive = EventArchive(spark, VIEW, str(archive_dir))
    archive.start_from(read_events(spark, data_dir, VIEW))
    return archive


def extend(spark, archive, data_dir, consumer="live"):
    supervise([archive.start(create_stored_feed(spark, data_dir), consumer)])


def read_appended_ids(archive):
    return archive.read().filter("msg_offset IS NOT NULL").select("user_id", "event_id")


def create_view_messages(*user_ids, first_offset=0):
    return messages(
        VIEW, [event(VIEW, user_id=user_id) for user_id in user_ids], first_offset
    )


def corrupt_parquet_data_pages(directory):
    """Zero out data pages but keep footers, so files can be skipped but reading a row fails."""
    for file in list_parquet_files(directory):
        content = file.read_bytes()
        footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        file.write_bytes(
            content[:4] + bytes(footer_offset - 4) + content[footer_offset:]
        )
        file.with_name(f".{file.name}.crc").unlink()


def test_append_does_not_rescan_initial_load(spark, tmp_path):
    initial_events = to_archive_rows([event(VIEW)] * 3)
    data_dir = write_tables(
        tmp_path / "data",
        view_events=initial_events,
        view_messages=create_view_messages("a", "b"),
    )
    archive = copy_archive(spark, data_dir, tmp_path / "archive")
    corrupt_parquet_data_pages(tmp_path / "archive")
    extend(spark, archive, data_dir, "first")
    add_parquet_file(
        data_dir, "view_messages", create_view_messages("c", first_offset=2)
    )
    extend(spark, archive, data_dir, "second")
    assert_rows_equal(read_appended_ids(archive), [("a", 4), ("b", 5), ("c", 6)])


def test_id_assignment_does_not_rematerialize_messages(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(ordering, "materialize")
    data_dir = write_tables(
        tmp_path / "data", view_messages=create_view_messages("a", "b")
    )
    archive = copy_archive(spark, data_dir, tmp_path / "archive")
    extend(spark, archive, data_dir)
    assert_rows_equal(read_appended_ids(archive), [("a", 1), ("b", 2)])


@pytest.mark.parametrize("task_rows", [2, 1_000])
def test_ids_are_consecutive_in_partition_and_offset_order(
    spark, at_any_size, tmp_path, task_rows
):
    offsets = [None, -(2**63), -1, *range(1_020, 1_030), 2**40, 2**63 - 1]
    positions = [
        (partition, offset) for partition in (None, -7, 0, 3) for offset in offsets
    ]
    message_rows = [
        (o, p, "shop-view", None, b"" if o == 1_023 else b"{}") for p, o in positions
    ]
    data_dir = write_tables(tmp_path / "data", view_messages=message_rows[::-1] * 2)
    archive = copy_archive(spark, data_dir, tmp_path / "archive")
    with overridden(spark, {ROWS_PER_TASK.key: task_rows}):
        extend(spark, archive, data_dir)
    valid_positions = enumerate(
        (position for position in positions if position[1] != 1_023), 1
    )
    expected = [(event_id, *position) for event_id, position in valid_positions]
    assert_rows_equal(archive.read().select("event_id", *MESSAGE_KEYS), expected)


def test_ids_are_consecutive_across_interleaved_writers(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", view_events=to_archive_rows([event(VIEW)])
    )
    writer_a, writer_b = (
        copy_archive(spark, data_dir, tmp_path / "archive") for _ in range(2)
    )
    for offset, (user_id, writer) in enumerate(
        {"a": writer_b, "b": writer_a, "c": writer_b}.items()
    ):
        add_parquet_file(
            data_dir,
            "view_messages",
            create_view_messages(user_id, first_offset=offset),
        )
        extend(spark, writer, data_dir)
    assert_rows_equal(read_appended_ids(writer_a), [("a", 2), ("b", 3), ("c", 4)])


@pytest.mark.parametrize(
    ("ids", "first"), [([], 1), ([None], 1), ([7, None, 7], 8), ([-5], -4)]
)
def test_handles_edge_case_initial_ids_and_malformed_messages(
    spark, tmp_path, ids, first
):
    initial_events = [event(VIEW, event_id=event_id) for event_id in ids]
    message_rows = messages(VIEW, [event(VIEW), b"{}", None, b""]) * 2
    data_dir = write_tables(
        tmp_path / "data", view_events=initial_events, view_messages=message_rows
    )
    archive = copy_archive(spark, data_dir, tmp_path / "archive")
    extend(spark, archive, data_dir)
    assert_rows_equal(read_appended_ids(archive), [("ann", first), (None, first + 1)])
    assert_rows_equal(
        archive.read().filter("msg_offset IS NULL").select("event_id"), zip(ids)
    )
    assert_rows_equal(archive.set_aside().select("value"), [(None,), (b"",)])


def test_interrupted_initial_load_resumes_and_ids_continue_after_it(
    spark, at_any_size, tmp_path
):
    initial_events = to_archive_rows([event(VIEW)] * 3)
    data_dir = write_tables(
        tmp_path / "data",
        view_events=initial_events,
        view_messages=create_view_messages("a"),
    )
    add_parquet_file(tmp_path / "archive", "view_events", initial_events[2:])
    archive = copy_archive(spark, data_dir, tmp_path / "archive")
    extend(spark, archive, data_dir)
    assert_rows_equal(archive.read().select("event_id"), zip([1, 2, 3, 4]))


@pytest.mark.parametrize("stored", [0, 1])
def test_archive_accepts_empty_initial_load(spark, as_if_huge, tmp_path, stored):
    data_dir = write_tables(tmp_path / "data", view_messages=create_view_messages("a"))
    if stored:
        add_parquet_file(
            tmp_path / "archive", "view_events", to_archive_rows([event(VIEW)])
        )
    archive = EventArchive(spark, VIEW, str(tmp_path / "archive"))
    archive.start_from(empty_table(spark, TABLE_SCHEMAS["view_events"]))
    extend(spark, archive, data_dir)
    assert_rows_equal(read_appended_ids(archive), [("a", stored + 1)])
