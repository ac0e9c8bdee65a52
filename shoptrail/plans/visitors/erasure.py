"""Apply visitor erasure requests to the event archive, raw messages and shop logs."""

import logging
import string
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    decode,
    explode,
    isnull,
    lit,
    posexplode_outer,
    regexp_extract_all,
    split,
    struct,
    translate,
    unix_date,
    when,
)

from shoptrail.functions.clock import utc_date
from shoptrail.operators.counts import sum_partial_counts
from shoptrail.operators.lookups import Lookup
from shoptrail.schemas import MESSAGE_KEYS, TABLE_SCHEMAS
from shoptrail.session import run_concurrently
from shoptrail.sources.scratch import resolve_job_folder, scratch_scope
from shoptrail.sources.tables import read_table
from shoptrail.sources.versioned_table import VersionedTable

SOURCES = (
    *("view_events", "purchase_events", "view_messages", "purchase_messages"),
    *("page_hits", "checkouts"),
)

# Each entry is (table to search, column to search, key columns, tables to delete from).
# Delete checkouts before their page hits, because only the hit links a checkout to a visitor.
_SEARCH_SPECS = (
    ("view_events", "user_id", ["user_id"], ["view_events"]),
    ("view_messages", "value", MESSAGE_KEYS, ["view_messages"]),
    ("page_hits", "user_id", ["hit_id"], ["checkouts", "page_hits"]),
    ("purchase_events", "user_id", ["user_id"], ["purchase_events"]),
    ("purchase_messages", "value", MESSAGE_KEYS, ["purchase_messages"]),
)

_UUID_PATTERN = r"\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"
_HTTP_FORBIDDEN = 403

# Row counts by UTC epoch day. Null timestamps map to a sentinel outside the timestamp range.
RowsByDay = dict[int, int]
_NULL_DAY_SENTINEL = 2**31 - 1

log = logging.getLogger(__name__)


def _bytes_as_text(col_name: str) -> Column:
    """Decode a column as ISO-8859-1 so it is searchable even if it is not valid UTF-8."""
    return decode(col(col_name).cast("binary"), "ISO-8859-1")


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _build_candidate_pattern(length: int, byte_values: Sequence[int]) -> str:
    """Build a regex capturing all substrings of ``length`` allowed bytes, including overlaps.

    A match not followed by an allowed byte is consumed, since no other match can start inside it.
    """
    char_class = "[%s]" % "".join(rf"\x{code:02x}" for code in byte_values)
    return rf"(?i)(?=({char_class}{{{length}}}))(?:\1(?!{char_class}))?"


def _row_date(df: DataFrame) -> Column:
    return utc_date("received_at" if "received_at" in df.columns else "timestamp")


class ErasureRequests:
    """IDs requested for erasure, prepared for ASCII case-insensitive substring matching.

    Testing every value against every ID would require a cross join. Instead, extract the substrings
    that have an ID's length and contain only bytes used in IDs, then equi-join them with the IDs.
    """

    def __init__(self, requests: DataFrame):
        """``requests`` must have a ``user_id`` column. Null and empty IDs are ignored."""
        ids = requests.select(_ascii_lower(_bytes_as_text("user_id")).alias("id"))
        ids = ids.filter(col("id") != "").distinct()
        self._ids = Lookup(ids.withColumn("requested", lit(True)), "requested-ids")
        chars = self._ids.rows.select(
            F.length("id").alias("length"), explode(split("id", ""))
        )
        self._shapes = [
            _build_candidate_pattern(length, codes)
            for length, codes in chars.groupBy("length")
            .agg(collect_set(F.ascii("col")))
            .collect()
        ]

    def found_in(
        self, df: DataFrame, col_name: str, keys: Sequence[str]
    ) -> tuple[Lookup, RowsByDay]:
        """Return the distinct ``keys`` of rows whose ``col_name`` contains a requested ID.

        Also return daily counts of all rows in ``df``, matched or not, computed in the same pass.
        """
        text = _bytes_as_text(col_name)
        substring_arrays = [
            regexp_extract_all(text, lit(pattern)) for pattern in self._shapes
        ]
        substrings = concat(array().cast("array<string>"), *substring_arrays)
        day = coalesce(unix_date(_row_date(df)), lit(_NULL_DAY_SENTINEL)).alias("day")
        candidates = df.select(
            *keys, day, posexplode_outer(substrings).alias("stretch", "id")
        )
        is_first_candidate = isnull("stretch") | (col("stretch") == 0)
        # Group all rows by day, and matched rows by key as well. Grouping sets would fill the
        # unused columns with nulls, which makes Spark's aggregation use more memory.
        group_flags = when(col("requested"), lit([False, True])).otherwise(lit([False]))
        by_key = col("by_key")
        zeros = {k: lit("0").cast(df.schema[k].dataType) for k in keys}
        grouped = (
            self._ids.onto(
                candidates.withColumn("id", _ascii_lower("id")), "id", "left"
            )
            .withColumn("by_key", explode(group_flags))
            .withColumns(
                {key: when(by_key, col(key)).otherwise(zeros[key]) for key in keys}
            )
            .groupBy(
                "by_key", when(by_key, 0).otherwise(col("day")).alias("day"), *keys
            )
            .agg(count_if(is_first_candidate).alias("rows"))
        )
        observation = Observation()
        day_counts = collect_list(when(~by_key, struct("day", "rows")))
        matches = (
            grouped.observe(observation, day_counts.alias("days"))
            .filter(by_key)
            .select(*keys)
        )
        return Lookup(matches, "requested-rows", count=F.count("*")), dict(
            observation.get["days"]
        )


class VisitorStores:
    """Copies of the six ``SOURCES`` tables under ``output``, from which visitors can be erased.

    Each table is replaced atomically, so it stays readable if a run is interrupted.
    ``rows_before`` holds each searched table's daily row counts at the start of the last erasure.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.tables = {
            name: VersionedTable(
                spark, f"{output}/{name}", TABLE_SCHEMAS[name].toDDL(), keys=[]
            )
            for name in SOURCES
        }
        self.rows_before: dict[str, RowsByDay] = {}

    def start_from(self, spark: SparkSession, data_dir: str) -> None:
        """Copy any tables from ``data_dir`` that have not been copied yet."""
        missing = (
            (name, table) for name, table in self.tables.items() if not table.exists()
        )
        copy_steps = (
            partial(t.replace, read_table(spark, data_dir, name)) for name, t in missing
        )
        run_concurrently(spark, copy_steps)

    def erase(self, requests: DataFrame) -> list[str]:
        """Delete rows containing a requested ``user_id``, cascading from page hits to checkouts.

        Superseded files are deleted only if this instance wrote them. Return the folders from
        earlier runs that may still contain erased rows; erasure is incomplete until they are
        removed.
        """

        def erase_matches(
            source: str, col_name: str, keys: Sequence[str], targets: Sequence[str]
        ) -> None:
            matches, self.rows_before[source] = matcher.found_in(
                self._rows(source), col_name, keys
            )
            for name in targets:
                self._remove(name, matches)

        with scratch_scope():
            matcher = ErasureRequests(requests)
            run_concurrently(
                requests.sparkSession,
                (partial(erase_matches, *spec) for spec in _SEARCH_SPECS),
            )
        return [
            path
            for table in self.tables.values()
            for path in table.release_superseded()
        ]

    def _rows(self, name: str) -> DataFrame:
        return self.tables[name].read()

    def _remove(self, name: str, keys: Lookup) -> None:
        if keys.figures["count"]:
            self.tables[name].replace(
                keys.onto(self._rows(name), keys.rows.columns, "anti")
            )


def _build_erasure_records(
    spark: SparkSession, row_counts: dict[str, RowsByDay]
) -> DataFrame:
    records = [
        {
            "source": name,
            "day": None if day == _NULL_DAY_SENTINEL else day,
            "erased_rows": count,
        }
        for name, day_counts in row_counts.items()
        for day, count in day_counts.items()
    ]
    # Unlike a list, an Arrow table does not require Python workers on the executors.
    schema = pa.schema(
        {"source": pa.string(), "day": pa.date32(), "erased_rows": pa.int64()}
    )
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def erase_visitors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Erase the requested visitors from the table copies and count erased and kept rows by day.

    ``requests`` defaults to the UUID user IDs of page hits with response code 403.
    ``data_dir`` is never modified. Folders from earlier runs that still need to be removed are
    logged and can be listed with ``superseded_folders``.
    """
    if requests is None:
        forbidden_hits = read_table(spark, data_dir, "page_hits").filter(
            f"response_code = {_HTTP_FORBIDDEN}"
        )
        requests = forbidden_hits.filter(col("user_id").rlike(_UUID_PATTERN))
    stores = VisitorStores(spark, resolve_job_folder(spark, output, "visitor-stores"))
    existing = {name for name, table in stores.tables.items() if table.exists()}
    stores.start_from(spark, data_dir)
    for path in stores.erase(requests):
        log.warning("The erasure is incomplete until this folder is removed: %s", path)

    def build_deltas(
        name: str, df: DataFrame, erased_delta: int, kept_delta: int
    ) -> DataFrame:
        deltas = df.select(lit(name), _row_date(df), lit(erased_delta), lit(kept_delta))
        return deltas.toDF("source", "day", "erased_rows", "kept_rows")

    # Reuse the search's row counts for new copies only; existing copies may be missing input rows.
    row_counts = {
        name: counts
        for name, counts in stores.rows_before.items()
        if name not in existing
    }
    uncounted = (name for name in SOURCES if name not in row_counts)
    # Count every input row as erased, then subtract the rows that are still stored.
    input_deltas = [
        build_deltas(name, read_table(spark, data_dir, name), 1, 0)
        for name in uncounted
    ]
    input_deltas.append(_build_erasure_records(spark, row_counts))
    stored_deltas = (
        build_deltas(name, stores.tables[name].read(), -1, 1) for name in SOURCES
    )
    return sum_partial_counts(
        ["source", "day"], ["erased_rows", "kept_rows"], *input_deltas, *stored_deltas
    )
