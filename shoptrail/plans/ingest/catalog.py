"""Ingest raw catalog CSV deliveries into the product table used for event enrichment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from shoptrail.operators.catalog import (
    ATTRIBUTE_COLUMNS,
    PRODUCT_COLUMNS,
    extract_valid_offers,
    deduplicate_by_sku,
    parse_catalog_lines,
)
from shoptrail.sources.scratch import resolve_job_folder
from shoptrail.sources.tables import read_table, save_table
from shoptrail.sources.versioned_table import VersionedTable

_ATTRIBUTE_TYPES = (
    "name string, price double, terms string, currency string, section string"
)


class ProductTable:
    """One current row per SKU in ``<output>/products``, with rejected lines stored alongside.

    Each row records its source ``delivery`` and is only overwritten by one with higher precedence,
    so merges are idempotent and order-independent. The ``start`` column holds the row's initial
    attributes for change detection.
    """

    def __init__(self, spark: SparkSession, output: str):
        schema = f"""
            sku string, {_ATTRIBUTE_TYPES}, start struct<{_ATTRIBUTE_TYPES}>,
            delivery struct<delivered_at timestamp, file_id bigint, earliness bigint>
        """
        self.table = VersionedTable(spark, f"{output}/products", schema, ["sku"])
        self.rejects_path = f"{output}/rejected_lines"

    def start_from(self, catalog: DataFrame) -> None:
        """Initialize the table from ``catalog`` if it does not exist."""
        if not self.table.exists():
            metadata_cols = {"start": struct(*ATTRIBUTE_COLUMNS), "delivery": lit(None)}
            self.table.replace(deduplicate_by_sku(catalog).withColumns(metadata_cols))

    def merge(self, lines: DataFrame) -> None:
        """Upsert products from raw CSV lines, rejecting lines without a SKU or a price.

        Precedence is by latest delivery, then highest file ID, then lowest line number. The
        selected record overwrites all attributes. Products are never deleted.
        """
        updates = extract_valid_offers(lines, self.rejects_path)
        latest_record = F.max(struct("delivery", *ATTRIBUTE_COLUMNS))
        merged = (
            self.table.read()
            .unionByName(updates, allowMissingColumns=True)
            .groupBy("sku")
            .agg(latest_record.alias("won"), F.max("start").alias("start"))
        )
        self.table.replace(merged.select("sku", "won.*", "start"))

    def read(self) -> DataFrame:
        """Return products marked ``inserted``, ``updated`` or ``unchanged`` since initial load."""
        change_type = (
            when(col("start").isNull(), "inserted")
            .when(col("start") == struct(*ATTRIBUTE_COLUMNS), "unchanged")
            .otherwise("updated")
        )
        return self.table.read().select(*PRODUCT_COLUMNS, change_type.alias("change"))


def load_catalog_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the delivered catalog files into a typed table, mapping columns by header.

    Empty or missing fields and prices that are not plain numbers become null.
    """
    parsed = parse_catalog_lines(read_table(spark, data_dir, "catalog_lines"))
    typed = parsed.select("file_id", "line_no", *PRODUCT_COLUMNS)
    return save_table(typed, resolve_job_folder(spark, output, "typed-catalog"))


def upsert_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the catalog deliveries into the product table, keeping one current row per SKU."""
    products = ProductTable(spark, resolve_job_folder(spark, output, "product-table"))
    products.start_from(read_table(spark, data_dir, "product_catalog"))
    products.merge(read_table(spark, data_dir, "catalog_lines"))
    return products.read()
