"""CSV reader for the product catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from shoptrail.functions.text import parse_number
from shoptrail.schemas import PRODUCT_SCHEMA


def read_catalog_file(
    spark: SparkSession, path: str, delimiter: str = ","
) -> DataFrame:
    """Read a single CSV file with a header row into the ``product_catalog`` schema.

    Columns are selected by name, extra columns are ignored, and schema inference is off. Quoted
    fields may span lines; Spark does not split multiline CSVs, so ``line_no`` follows file order.
    """
    raw_df = spark.read.csv(
        path, sep=delimiter, header=True, escape='"', multiLine=True
    )
    catalog = raw_df.select(
        monotonically_increasing_id().alias("line_no"), *PRODUCT_SCHEMA.names
    )
    return catalog.withColumn("price", parse_number(col("price")))
