"""Incremental sessionization of the live view stream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_set, lit, when

from shoptrail.functions.clock import DAY, time_bucket_index
from shoptrail.operators.events import filter_successful
from shoptrail.operators.messages import decode
from shoptrail.operators.sessions import (
    SESSION_GAP_SECONDS,
    merge_partial_sessions,
    build_partial_sessions,
)
from shoptrail.schemas import VIEW
from shoptrail.sources.scratch import WorkingTable
from shoptrail.streaming.live_table import KeyedLiveTable, collect_affected_days
from shoptrail.streaming.running import Feed, cached


class VisitorSessions(KeyedLiveTable):
    """One row per session, including open ones. A late view may extend a session or merge two.

    Spark's session windows need a watermark and emit a session only after it closes. Instead, the
    stored table serves as the state: a batch's views are merged with the same visitors' sessions.
    Sessions are partitioned by end day, and a batch reads each affected day and the day after it.
    For the few sessions that span more days, the table metadata records the start and end day.
    """

    schema = (
        "user_id string, session_start timestamp, session_end timestamp, views bigint"
    )
    keys = ("user_id", "session_end")
    day_column = "session_end"

    def _stream(self, feed: Feed) -> DataFrame:
        views = decode(
            feed.messages(VIEW), VIEW, ["timestamp", "user_id", "response_code"]
        )
        return filter_successful(views, "user_id", "timestamp").drop("response_code")

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._table.exists():
            sessions = merge_partial_sessions(build_partial_sessions(batch_df))
            self._store(sessions.withColumn("superseded", lit(False)), batch_id)
            return
        with cached(build_partial_sessions(batch_df)) as partial_sessions:
            gap = SESSION_GAP_SECONDS
            if affected_days := collect_affected_days(
                partial_sessions, ("session_start", -gap), ("session_end", gap)
            ):
                end_days = affected_days | {day + 1 for day in affected_days}
                for start_day, end_day in self._long_spans():
                    if any(start_day <= day <= end_day for day in affected_days):
                        end_days.add(end_day)
                stored_sessions = self._table.read_days(end_days).join(
                    partial_sessions, "user_id", "semi"
                )
                self._store(self._changes(stored_sessions, partial_sessions), batch_id)

    def _long_spans(self) -> list[list[int]]:
        return self._table.notes().get("long_spans", [])

    def _store(self, changes: DataFrame, batch_id: int) -> None:
        start_day, end_day = (
            time_bucket_index(column, DAY)
            for column in ("session_start", "session_end")
        )
        long_spans = collect_set(
            when(end_day - start_day > 1, array(start_day, end_day))
        )
        staged = WorkingTable(changes, "changed-sessions", long_spans=long_spans)
        spans = sorted(
            [*self._long_spans(), *staged.figures["long_spans"]], reverse=True
        )
        longest_by_end_day = {span[1]: span for span in spans}
        metadata = {
            "batch_id": batch_id,
            "long_spans": list(longest_by_end_day.values()),
        }
        self._table.upsert(staged.rows, metadata, removed="superseded")

    def _changes(
        self, stored_sessions: DataFrame, partial_sessions: DataFrame
    ) -> DataFrame:
        """Return new and updated sessions, plus the ``superseded`` ones merged into them."""
        previous_counts = stored_sessions.select(
            *self.keys, col("views").alias("views_before")
        )
        return (
            merge_partial_sessions(partial_sessions.unionByName(stored_sessions))
            .join(previous_counts, list(self.keys), "full")
            .filter(~col("views").eqNullSafe(col("views_before")))
            .withColumn("superseded", col("views").isNull())
        )
