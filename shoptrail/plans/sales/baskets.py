"""Market basket analysis: co-purchased product pairs and frequent category itemsets."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shoptrail.operators.events import filter_successful
from shoptrail.operators.lookups import Lookup
from shoptrail.plans.inputs import read_archived_purchases
from shoptrail.schemas import VISITOR_PRODUCT_KEYS
from shoptrail.settings import SHUFFLE_PARTITIONS
from shoptrail.sources.scratch import materialize

MIN_SUPPORT_PERCENT = 1
MIN_SET_BUYERS = 3

# Large baskets are hashed into chunks of about this many products, which are paired separately.
PRODUCTS_PER_CHUNK = 256


def find_product_pairs(
    purchases: DataFrame, chunk_products: int = PRODUCTS_PER_CHUNK
) -> DataFrame:
    """Return product pairs with at least two common buyers, and their lift over all buyers.

    Self-joining whole baskets would let one reseller generate pairs quadratic in the catalog size.
    Of any two common buyers, however, the one with the smaller basket is the top buyer of neither
    product. Excluding each product's top buyer from pair generation therefore loses no pair and
    removes the largest basket entirely. A lookup then adds top buyers back to the pair counts.
    """
    distinct_purchases = (
        filter_successful(purchases, *VISITOR_PRODUCT_KEYS)
        .select(*VISITOR_PRODUCT_KEYS)
        .distinct()
    )
    user_products = materialize(distinct_purchases, "bought")
    basket_sizes = user_products.groupBy("user_id").agg(count("*").alias("basket"))
    basket_lookup = Lookup(basket_sizes, "basket-sizes", buyers=count("*"))
    with_basket_size = basket_lookup.onto(user_products, "user_id")
    product_lookup = Lookup(
        _find_multi_buyer_products(with_basket_size), "product-buyers"
    )

    is_pairable = (col("user_id") != col("top")) & (col("basket") > 1)
    pairs = _count_pairs(
        product_lookup.onto(with_basket_size, "product_id").filter(is_pairable),
        chunk_products,
    )
    for side in "ab":
        side_lookup = product_lookup.named(
            f"product_{side}", f"buyers_{side}", f"top_{side}"
        )
        pairs = side_lookup.onto(pairs, f"product_{side}")

    expected_buyers = (
        col("buyers_a") / basket_lookup.figures["buyers"] * col("buyers_b")
    )
    return (
        _add_top_buyer_counts(pairs, user_products)
        .filter(col("buyers_both") >= 2)
        .select("product_a", "product_b", "buyers_both", "buyers_a", "buyers_b")
        .withColumn("lift", col("buyers_both") / expected_buyers)
    )


def _find_multi_buyer_products(user_products: DataFrame) -> DataFrame:
    """Return products with at least two ``buyers``, and their ``top`` buyer by basket size."""
    top_buyer = F.max(struct("basket", "user_id"))["user_id"]
    products = user_products.groupBy("product_id").agg(
        count("*").alias("buyers"), top_buyer.alias("top")
    )
    return products.filter(col("buyers") >= 2)


def _count_pairs(user_products: DataFrame, chunk_products: int) -> DataFrame:
    """Count ``buyers_both`` per product pair, splitting large baskets over tasks to limit skew."""
    chunk = pmod(xxhash64("product_id"), ceil(col("basket") / chunk_products))
    chunks = user_products.groupBy("user_id", chunk.alias("chunk")).agg(
        collect_list("product_id").alias("products")
    )
    left, right = col("one"), col("other")
    return (
        chunks.join(chunks.toDF("user_id", "other_chunk", "other_products"), "user_id")
        .filter(col("chunk") <= col("other_chunk"))
        .repartition(
            SHUFFLE_PARTITIONS.of(user_products.sparkSession),
            "user_id",
            "chunk",
            "other_chunk",
        )
        .withColumn("one", explode("products"))
        .withColumn("other", explode("other_products"))
        .filter((col("chunk") < col("other_chunk")) | (left < right))
        .groupBy(
            least(left, right).alias("product_a"),
            greatest(left, right).alias("product_b"),
        )
        .agg(count("*").alias("buyers_both"))
    )


def _add_top_buyer_counts(pairs: DataFrame, user_products: DataFrame) -> DataFrame:
    """Add each product's top buyer to ``buyers_both`` if they also bought the other product."""
    for side, other_side in ("ab", "ba"):
        buyer_col = f"top_{side}"
        product_col = f"product_{other_side}"
        buyer_products = user_products.toDF(buyer_col, product_col).withColumn(
            f"shared_{side}", col(buyer_col)
        )
        pairs = pairs.join(buyer_products, [buyer_col, product_col], "left")
    top_buyers = array_distinct(array_compact(array("shared_a", "shared_b")))
    return pairs.withColumn("buyers_both", col("buyers_both") + size(top_buyers))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-purchased product pairs and their lift, for cross-selling."""
    return find_product_pairs(read_archived_purchases(spark, data_dir))


def mine_category_itemsets(purchases: DataFrame) -> DataFrame:
    """Mine category itemsets of any size that meet the minimum support, using FP-growth.

    Infrequent categories are dropped before baskets are collected, so basket size is bounded by
    the number of frequent categories, even for a buyer with many misspelt ones.
    """
    columns = ["user_id", "product_category"]
    user_categories = materialize(
        filter_successful(purchases, *columns).select(*columns).distinct(), "bought"
    )
    buyer_count = max(user_categories.select("user_id").distinct().count(), 1)
    min_buyers = max(MIN_SET_BUYERS, math.ceil(buyer_count * MIN_SUPPORT_PERCENT / 100))

    frequent_categories = (
        user_categories.groupBy("product_category")
        .count()
        .filter(col("count") >= min_buyers)
    )
    category_if_frequent = when(col("count").isNotNull(), col("product_category"))
    baskets = (
        Lookup(frequent_categories, "frequent-categories")
        .onto(user_categories, "product_category", "left")
        .groupBy("user_id")
        .agg(collect_list(category_if_frequent).alias("items"))
        .select("items")
    )
    # FPGrowth rounds the minimum count up, so subtract 0.5 to get exactly min_buyers.
    fp_growth = FPGrowth(minSupport=min(1.0, (min_buyers - 0.5) / buyer_count))
    return fp_growth.fit(materialize(baskets, "baskets")).freqItemsets.select(
        sort_array("items").alias("categories"),
        size("items").alias("set_size"),
        col("freq").alias("buyers"),
        (col("freq") / buyer_count).alias("support"),
    )


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine category itemsets shared by at least 1% of buyers, with a minimum of three buyers."""
    return mine_category_itemsets(read_archived_purchases(spark, data_dir))
