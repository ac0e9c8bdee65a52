"""Parse product catalog CSV deliveries and deduplicate products by SKU."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, get, min_by, struct, when

from shoptrail.functions.nulls import all_not_null
from shoptrail.functions.text import split_csv_line, parse_number
from shoptrail.operators.lookups import Lookup
from shoptrail.schemas import PRODUCT_SCHEMA
from shoptrail.sources.scratch import materialize
from shoptrail.sources.tables import append_new_rows

PRODUCT_COLUMNS = tuple(PRODUCT_SCHEMA.names)
ATTRIBUTE_COLUMNS = tuple(name for name in PRODUCT_COLUMNS if name != "sku")


def deduplicate_by_sku(catalog: DataFrame) -> DataFrame:
    """Return one row per SKU, with all attributes (even nulls) from its lowest ``line_no``."""
    with_sku_df = catalog.filter(col("sku").isNotNull())
    deduped_df = with_sku_df.groupBy("sku").agg(
        min_by(struct(*ATTRIBUTE_COLUMNS), "line_no").alias("first")
    )
    return deduped_df.select("sku", "first.*")


def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    """Add typed product columns to every non-empty data line of the delivered CSV files.

    Line 1 of each ``file_id`` is the header and defines the column order. Headers are joined to the
    data lines, so a large file can be parsed by multiple tasks in parallel.
    """
    fields = split_csv_line(col("line"))
    is_header = col("line_no") == 1
    headers = lines.filter(is_header).withColumn("fields", fields)
    positions = (
        array_position("fields", name).cast("int").alias(name)
        for name in PRODUCT_COLUMNS
    )
    layouts = headers.select("file_id", struct(*positions).alias("layout"))

    columns = {name: get("fields", col("layout")[name] - 1) for name in PRODUCT_COLUMNS}
    columns["price"] = parse_number(columns["price"])
    return (
        Lookup(layouts, "csv-layouts")
        .onto(lines.filter(~is_header & (col("line") != "")), "file_id")
        .withColumn("fields", fields)
        .withColumns(columns)
        .drop("fields", "layout")
    )


def extract_valid_offers(lines: DataFrame, rejects_path: str) -> DataFrame:
    """Return valid offers and idempotently append lines with no SKU or price to ``rejects_path``.

    Among offers for the same SKU, the greatest ``delivery`` takes precedence: latest
    ``delivered_at``, then highest ``file_id``, then lowest ``line_no``.
    """
    parsed_df = materialize(parse_catalog_lines(lines), "parsed-lines")
    is_valid = all_not_null("sku", "price")
    reason = when(col("sku").isNull(), "no_sku").otherwise("no_price").alias("reason")
    rejected_df = parsed_df.filter(~is_valid).select(*lines.columns, reason)
    append_new_rows(rejected_df, rejects_path, ["file_id", "line_no"])
    delivery = struct("delivered_at", "file_id", (-col("line_no")).alias("earliness"))
    return parsed_df.filter(is_valid).select(
        *PRODUCT_COLUMNS, delivery.alias("delivery")
    )
