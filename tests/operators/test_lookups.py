import pytest
from pyspark.sql.functions import col, expr, lit, repeat, spark_partition_id, when

from shoptrail.operators.geolocation import Ipv4Locator
from shoptrail.operators.lookups import Lookup
from shoptrail.operators.shop_logs import ProductLookup
from shoptrail.settings import BROADCAST_MAX_BYTES, overridden
from tests.shop import NORTH_IP, SAMPLE_IP_RANGES, table
from tests.support import assert_rows_equal, get_physical_plan


def test_lookup_broadcast_depends_on_uncompressed_size(spark):
    def get_join_plan(text_length):
        lookup_df = spark.range(100).withColumn("text", repeat(lit("x"), text_length))
        return get_physical_plan(
            Lookup(lookup_df, "texts").onto(spark.range(10**9), "id", "left")
        )

    with overridden(spark, {BROADCAST_MAX_BYTES.key: 50_000}):
        assert "BroadcastHashJoin" in get_join_plan(10)
        assert "Broadcast" not in get_join_plan(1_000)


@pytest.fixture
def unaided(spark, as_if_huge):
    """Disable broadcast joins and adaptive query execution so neither mitigates key skew."""
    settings = {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 32}
    with overridden(spark, settings):
        yield


def make_skewed_keys(spark, hot_key, other_key_expr, column_name):
    key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(expr(other_key_expr))
    return spark.range(0, 30_000, numPartitions=32).select(key.alias(column_name))


def max_partition_share(df):
    partition_sizes = (
        df.select(spark_partition_id().alias("task"), "*")
        .toPandas()["task"]
        .value_counts()
    )
    assert partition_sizes.sum() == 30_000
    return partition_sizes.max() / partition_sizes.sum()


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("hot", [4, None])
def test_salted_join_matches_unsalted_join(spark, unaided, how, hot):
    skewed_df = make_skewed_keys(spark, hot, "id % 999", "key")
    lookup_df = spark.range(0, 1_200, 2).selectExpr("id % 600 AS key", "id AS value")
    assert_rows_equal(
        Lookup(lookup_df, "values").onto(skewed_df, "key", how),
        skewed_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("hot", [NORTH_IP, "2001:db8::1", None])
def test_ip_lookup_spreads_hot_key_across_partitions(spark, unaided, hot):
    events_df = make_skewed_keys(
        spark, hot, "concat_ws('.', id % 200, id % 251, 0, 1)", "ip"
    )
    locator = Ipv4Locator(table(spark, "ip_ranges", SAMPLE_IP_RANGES))
    assert max_partition_share(locator.locate(events_df)) < 0.1


def test_product_lookup_spreads_hot_key_across_partitions(spark, unaided):
    catalog = ProductLookup(
        table(spark, "product_catalog", [{"line_no": 1, "sku": "p1"}])
    )
    hits_df = make_skewed_keys(spark, "p1", "string(id)", "product_id")
    assert max_partition_share(catalog.attach(hits_df)) < 0.1
