"""Item-to-item similarity for finding substitute products, based on in-session co-occurrence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    sqrt,
    stack,
    struct,
    when,
)

from shoptrail.operators.lookups import Lookup
from shoptrail.operators.ordering import last_of
from shoptrail.operators.ranking import top_n_per_key
from shoptrail.operators.sessions import build_product_paths
from shoptrail.plans.inputs import read_archived_views
from shoptrail.sources.scratch import materialize

NUM_NEIGHBOURS = 10

# Added to the cosine denominator so that a chance co-occurrence of two rare products scores low.
SHRINKAGE = 10


def _build_cooccurrence_pairs(paths: DataFrame) -> DataFrame:
    """Build each visitor's product pairs (``a`` <= ``b``) from views at most two steps apart.

    Each product is also paired with itself so that its visitors are counted in the same pass.
    """
    lag_1 = col("previous_product")
    lag_2 = when(lag_1.isNotNull(), col("earlier.previous_product"))
    pair_cols = least("product_id", "other").alias("a"), greatest(
        "product_id", "other"
    ).alias("b")
    return (
        paths.withColumn("other", explode(array("product_id", lag_1, lag_2)))
        .filter(col("other").isNotNull())
        .select("*", *pair_cols)
    )


def compared_products(views: DataFrame) -> DataFrame:
    """Count the distinct ``visitors`` who co-viewed each product pair (``a`` <= ``b``)."""
    paths = build_product_paths(views).look_back(
        earlier=last_of(struct("previous_product"))
    )
    distinct_visitor_pairs = (
        paths.apply(_build_cooccurrence_pairs).group(["a", "b"]).rows()
    )
    return distinct_visitor_pairs.groupBy("a", "b").agg(count("*").alias("visitors"))


def find_nearest_products(views: DataFrame, top_n: int = NUM_NEIGHBOURS) -> DataFrame:
    """Return each product's ``top_n`` nearest neighbours, with a ``similarity`` from 0 to 1.

    Two products co-occur when viewed within two steps of each other. Similarity is the pair's
    ``visitors`` divided by the geometric mean of both products' visitor counts plus ``SHRINKAGE``,
    which corrects for popularity bias. Counting each visitor once per pair limits the impact of
    crawlers. The number of pairs is linear in the number of views, regardless of session length.
    """
    counts = materialize(compared_products(views), "comparisons")
    is_cross_pair = col("a") != col("b")

    visitor_counts = Lookup(
        counts.filter(~is_cross_pair).select("a", "visitors"), "audiences"
    )
    pairs = counts.filter(is_cross_pair)
    for side in "ab":
        pairs = visitor_counts.named(side, f"audience_{side}").onto(pairs, side)
    similarity = col("visitors") / (sqrt("audience_a") * sqrt("audience_b") + SHRINKAGE)
    symmetric_pairs = stack(lit(2), "a", "b", "b", "a").alias(
        "product_id", "similar_product_id"
    )
    scored = pairs.select(symmetric_pairs, similarity.alias("similarity"), "visitors")
    neighbours = top_n_per_key(
        scored, ["product_id"], [desc("similarity"), "similar_product_id"], top_n
    )
    return neighbours.select(
        "product_id", "rank", "similar_product_id", "similarity", "visitors"
    )


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each product's closest substitutes, based on browsing sequences."""
    return find_nearest_products(read_archived_views(spark, data_dir))
