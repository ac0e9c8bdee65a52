"""Export the archive as a star schema for BI: daily facts with place and product dimensions."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, struct

from shoptrail.functions.clock import utc_date, utc_midnight
from shoptrail.functions.money import EURO_RATE, Rate, order_total
from shoptrail.functions.nulls import all_not_null, sum_or_zero
from shoptrail.operators.counts import counts_by_kind
from shoptrail.operators.events import filter_successful
from shoptrail.operators.geolocation import Locator
from shoptrail.operators.lookups import Lookup
from shoptrail.operators.numbering import get_next_sequence_number, add_sequence_numbers
from shoptrail.operators.shop_logs import ProductLookup
from shoptrail.plans.inputs import read_archived_events, place_locator, product_catalog
from shoptrail.session import run_concurrently
from shoptrail.sources.day_folder import DatePartitionedTable
from shoptrail.sources.scratch import WorkingTable, resolve_job_folder, scratch_scope
from shoptrail.sources.tables import create_append_writer, read_if_present

_LOCATION_COLUMNS = ("country", "region", "city")
_PRODUCT_ATTRIBUTES = ("product_category", "product_section")
_MEASURES = ("total_views", "total_purchases", "revenue")
_FACT_SCHEMA = """
    event_date date, place_key bigint, product_key bigint,
    total_views bigint, total_purchases bigint, revenue double
"""


class UnmatchedFactsError(RuntimeError):
    """Raised when a fact row does not match exactly one row in each dimension."""


class Dimension:
    """An append-only dimension with one row and a stable surrogate ``key`` per ``natural_key``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        natural_key: Sequence[str],
        attributes: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._key = key
        self._identity = natural_key
        self._columns = [*natural_key, *attributes]
        # Wrap the natural key in a struct to make joins null-safe.
        self._member = struct(*natural_key).alias("member")

    def read(self) -> DataFrame:
        schema = ", ".join(
            [f"{self._key} bigint", *(f"{name} string" for name in self._columns)]
        )
        return read_if_present(self._spark, self._path, schema)

    def extend(self, members: DataFrame) -> None:
        """Append new members with the next surrogate keys. ``members`` must be deduplicated."""
        existing = self.read()
        incoming = members.select(*self._columns, self._member)
        unmatched = incoming.join(existing.select(self._member), "member", "anti").drop(
            "member"
        )
        new_members = WorkingTable(unmatched, "new-members", count=count("*"))
        if new_members.figures["count"]:
            next_key = get_next_sequence_number(existing, self._key)
            create_append_writer(
                add_sequence_numbers(
                    new_members.rows, self._key, next_key, self._identity
                )
            ).parquet(self._path)

    def keyed(self, facts: DataFrame) -> DataFrame:
        """Replace the natural key in ``facts`` with the surrogate key, or null if unmatched."""
        key_lookup = Lookup(
            self.read().select(self._member, self._key), "dimension-keys"
        )
        joined = key_lookup.onto(facts.select("*", self._member), "member", "left")
        return joined.drop("member", *self._identity)

    def described(self, facts: DataFrame) -> DataFrame:
        return Lookup(self.read(), "dimension").onto(facts, self._key)


class ReportModel:
    """The plain Parquet tables ``facts``, ``places`` and ``products`` under ``output``."""

    def __init__(self, spark: SparkSession, output: str):
        self.facts = DatePartitionedTable(spark, f"{output}/facts", _FACT_SCHEMA)
        self.places = Dimension(
            spark, f"{output}/places", "place_key", _LOCATION_COLUMNS
        )
        self.products = Dimension(
            spark,
            f"{output}/products",
            "product_key",
            ["product_id"],
            _PRODUCT_ATTRIBUTES,
        )

    def load(
        self,
        events: DataFrame,
        locator: Locator,
        catalog: ProductLookup,
        rate: Rate = EURO_RATE,
    ) -> None:
        """Load complete days of events. Reloading a day overwrites its fact partition.

        Dimensions are loaded first. Facts are written only after a referential integrity check.
        """
        revenue = sum_or_zero(order_total(rate)).cast("double").alias("revenue")
        grouped = locator.locate(filter_successful(events)).groupBy(
            utc_date("timestamp").alias("event_date"), *_LOCATION_COLUMNS, "product_id"
        )
        with scratch_scope():
            daily = WorkingTable(
                grouped.agg(*counts_by_kind(), revenue), "days", count=count("*")
            )
            places = daily.rows.select(*_LOCATION_COLUMNS).distinct()
            products = catalog.attach(daily.rows.select("product_id").distinct())
            dim_loads = partial(self.places.extend, places), partial(
                self.products.extend, products
            )
            run_concurrently(events.sparkSession, dim_loads)
            facts = WorkingTable(
                self.products.keyed(self.places.keyed(daily.rows)),
                "facts",
                count=count("*"),
                matched=count_if(all_not_null("place_key", "product_key")),
            )
            if (
                not daily.figures["count"]
                == facts.figures["count"]
                == facts.figures["matched"]
            ):
                raise UnmatchedFactsError(
                    f"A load for {self.facts.folder.path} was held back."
                )
            self.facts.replace_partitions(facts.rows)

    def read(self) -> DataFrame:
        """Return the facts joined with their dimension attributes."""
        joined = self.products.described(self.places.described(self.facts.read()))
        product_cols = ["product_key", "product_id", *_PRODUCT_ATTRIBUTES]
        return joined.select(
            "event_date", "place_key", *_LOCATION_COLUMNS, *product_cols, *_MEASURES
        )


def export_report_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split: date = date(2025, 2, 17),
    rate: Rate = EURO_RATE,
    catalog_file: str | None = None,
) -> DataFrame:
    """Export the archive as daily facts plus place and product dimensions with stable keys.

    The load runs in two batches: the days before ``split``, then the remaining days and any events
    with a null timestamp.
    """
    model = ReportModel(spark, resolve_job_folder(spark, output, "report-model"))
    events = read_archived_events(spark, data_dir)
    locator = place_locator(spark, data_dir, *_LOCATION_COLUMNS)
    catalog = ProductLookup(product_catalog(spark, data_dir, catalog_file))
    is_before_split = col("timestamp") < utc_midnight(split)
    for condition in (is_before_split, ~is_before_split | isnull("timestamp")):
        model.load(events.filter(condition), locator, catalog, rate)
    return model.read()
