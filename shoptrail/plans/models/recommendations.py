"""Personalized product recommendations based on popularity and each visitor's shelf affinity.

A ``shelf`` is a (section, category) pair, such as women's coats. The model assumes a visitor picks
a shelf, then a product in proportion to its distinct visitor count. Shelf affinity comes from the
visitor's history, smoothed towards a global prior. Fitting the model requires only sums.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    lag,
    least,
    lit,
    sequence,
    stack,
    struct,
    when,
    xxhash64,
)

from shoptrail.functions.clock import utc_midnight
from shoptrail.operators.events import filter_successful
from shoptrail.operators.lookups import Lookup
from shoptrail.operators.ordering import order_within_keys, sum_of
from shoptrail.operators.ranking import top_n_per_key
from shoptrail.plans.inputs import read_archived_events
from shoptrail.plans.models import TRAINING_CUTOFF
from shoptrail.schemas import VISITOR_PRODUCT_KEYS
from shoptrail.settings import SHUFFLE_PARTITIONS
from shoptrail.sources.scratch import WorkingTable, resolve_job_folder, materialize
from shoptrail.sources.tables import save_table

NUM_RECOMMENDATIONS = 10

# The global prior has the same weight as this many products in a visitor's history.
GLOBAL_PRIOR_WEIGHT = 7

# Sentinel shelf ID for the ranking of all products. Real shelf IDs are odd, so they cannot collide.
_GLOBAL_RANKING_ID = 0


def recommendations(events: DataFrame, top_n: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Return each visitor's top-scoring products, excluding those already viewed or purchased.

    To avoid scoring the full catalog, candidates are limited to the first ``top_n`` unseen
    products in each of the visitor's shelf rankings and in the global ranking. No other product
    can outscore those, so the result is exact.
    """
    shelf_id = xxhash64("product_section", "product_category").bitwiseOR(1)
    by_visitor_product = filter_successful(events, *VISITOR_PRODUCT_KEYS).groupBy(
        *VISITOR_PRODUCT_KEYS
    )
    interactions = WorkingTable(
        by_visitor_product.agg(F.min(shelf_id).alias("shelf")),
        "known",
        pairs=count("*"),
    )
    rankings = Lookup(
        _build_popularity_rankings(interactions.rows, interactions.figures["pairs"]),
        "charts",
    )

    # Each visitor has at most one row per product. All steps below reuse this partitioning.
    num_partitions = SHUFFLE_PARTITIONS.of(events.sparkSession)
    history = interactions.rows.select(*VISITOR_PRODUCT_KEYS).repartition(
        num_partitions, "user_id"
    )
    known_ranks = _number_known_ranks(
        rankings.onto(history, "product_id").select("user_id", "shelf", "place")
    )
    unseen_ranks = _get_top_unseen_ranks(
        _with_score_threshold(known_ranks, rankings, top_n), top_n
    )
    candidates = (
        rankings.onto(unseen_ranks, ["shelf", "place"])
        .filter(_candidate_score() >= col("bar"))
        .groupBy(*VISITOR_PRODUCT_KEYS)
        .agg(F.max(_candidate_score()).alias("score"))
    )
    top_candidates = top_n_per_key(
        candidates, ["user_id"], [desc("score"), "product_id"], top_n
    )
    return top_candidates.select("user_id", "rank", "product_id", "score")


def _candidate_score() -> Column:
    """Score a ranking entry for a visitor who has seen ``known`` products in that ranking."""
    return col("known") * col("share") + col("shop_taste")


def _build_popularity_rankings(
    interactions: DataFrame, num_interactions: int
) -> DataFrame:
    """Rank each shelf's products by descending visitor count, with 0-based ``place`` and ``share``.

    Each product is ranked both in the shelf where it had the most visitors and globally.
    """
    primary_shelf = F.max(struct("count", "shelf"))["shelf"]
    visitor_count = col("audience")
    entries = materialize(
        interactions.groupBy("product_id", "shelf")
        .count()
        .groupBy("product_id")
        .agg(primary_shelf.alias("shelf"), F.sum("count").alias("audience"))
        .withColumn("shelf", explode(array("shelf", lit(_GLOBAL_RANKING_ID))))
        .withColumn("falling", -visitor_count),
        "chart-entries",
    )
    shelf_totals = entries.groupBy("shelf").agg(F.sum(visitor_count).alias("total"))
    share = when(
        col("shelf") != _GLOBAL_RANKING_ID, visitor_count / col("total")
    ).otherwise(0)
    ordered = order_within_keys(entries, ["shelf"], ["falling", "product_id"])
    return (
        Lookup(shelf_totals, "shelves")
        .onto(ordered.look_back(place=sum_of(lit(1))).rows(), "shelf")
        .withColumns(
            {
                "share": share,
                "shop_taste": GLOBAL_PRIOR_WEIGHT * visitor_count / num_interactions,
            }
        )
        .select("shelf", "place", "product_id", "share", "shop_taste")
    )


def _number_known_ranks(known_ranks: DataFrame) -> DataFrame:
    """Add ``previous`` rank, row number ``nth`` and row count ``known`` per visitor and shelf."""
    rank_window = Window.partitionBy("user_id", "shelf").orderBy("place")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return known_ranks.withColumns(
        {
            "previous": lag("place", default=-1).over(rank_window),
            "nth": F.row_number().over(rank_window),
            "known": count("*").over(unbounded_window),
        }
    )


def _with_score_threshold(
    known_ranks: DataFrame, rankings: Lookup, top_n: int
) -> DataFrame:
    """Add ``bar``, a lower bound on the scores of the visitor's ``top_n`` best candidates.

    The first ``top_n + known`` entries of a ranking include at least ``top_n`` unseen products,
    so the score of the last of those entries is a valid bound.
    """
    max_score = F.max(_candidate_score()).over(Window.partitionBy("user_id"))
    cutoff_ranks = known_ranks.withColumn("last_needed", top_n + col("known") - 1)
    entries = rankings.named(
        "shelf", "last_needed", "product_id", "share", "shop_taste"
    )
    cutoff_entries = entries.onto(cutoff_ranks, ["shelf", "last_needed"], "left")
    return cutoff_entries.withColumn("bar", coalesce(max_score, lit(0)))


def _get_top_unseen_ranks(known_ranks: DataFrame, top_n: int) -> DataFrame:
    """Return the ranks of the first ``top_n`` unseen products per visitor and shelf.

    These fall in the gaps before each known rank and after the last one. An unseen rank that
    follows k known ranks qualifies if it is less than ``top_n`` + k.
    """
    rank = col("place")
    row_number = col("nth")
    known_count = col("known")
    gap_before = col("previous") + 1, least(rank, top_n + row_number - 1) - 1
    gap_after = when(row_number == known_count, rank + 1), top_n + known_count - 1
    gaps = stack(lit(2), *gap_before, *gap_after).alias("first", "last")
    passthrough_cols = "user_id", "shelf", "known", "bar"
    return (
        known_ranks.select(*passthrough_cols, gaps)
        .filter(col("first") <= col("last"))
        .select(*passthrough_cols, explode(sequence("first", "last")).alias("place"))
    )


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on events before ``cutoff`` and write the top ten unseen products for each visitor."""
    train_events = read_archived_events(spark, data_dir).filter(
        col("timestamp") < utc_midnight(cutoff)
    )
    return save_table(
        recommendations(train_events),
        resolve_job_folder(spark, output, "recommendations"),
    )
