"""Identity resolution: link cookie IDs that belong to the same visitor."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    size,
)

from shoptrail.functions.nulls import all_not_null
from shoptrail.operators.components import connected_components
from shoptrail.operators.lookups import Lookup
from shoptrail.operators.ranking import top_n_per_key
from shoptrail.plans.inputs import read_archived_views
from shoptrail.schemas import DEVICE_FIELDS
from shoptrail.sources.scratch import materialize

# An IP and device signature with more IDs than this is treated as public (e.g. an office gateway).
MAX_IDS_PER_SIGNATURE = 5

_SIGNATURE = ("ip", *DEVICE_FIELDS)


def _build_identity_edges(user_signatures: DataFrame, max_ids: int) -> DataFrame:
    """Build edges linking each ID of a non-public signature to that signature's smallest ID.

    At most ``max_ids + 1`` IDs are collected per signature, enough to tell whether it is public.
    """
    return (
        top_n_per_key(
            user_signatures.filter(all_not_null(*_SIGNATURE)),
            _SIGNATURE,
            ["user_id"],
            max_ids + 1,
        )
        .groupBy(*_SIGNATURE)
        .agg(collect_list("user_id").alias("ids"))
        .filter(size("ids").between(2, max_ids))
        .select(array_min("ids").alias("a"), explode("ids").alias("b"))
    )


def build_identity_clusters(
    views: DataFrame, max_ids: int = MAX_IDS_PER_SIGNATURE
) -> DataFrame:
    """Cluster user IDs into connected components linked by shared signatures.

    The cluster ID is its smallest user ID. An unlinked ID forms a singleton cluster.
    """
    identified_views = views.filter(col("user_id") != "")
    user_signatures = materialize(
        identified_views.select(*_SIGNATURE, "user_id").distinct(), "sightings"
    )
    members = connected_components(
        _build_identity_edges(user_signatures, max_ids)
    ).toDF("user_id", "component")
    clusters = members.groupBy("component").agg(
        F.min("user_id").alias("first_id"), count("*").alias("ids")
    )
    linked_ids = Lookup(clusters, "clusters").onto(members, "component")
    visitors = (
        user_signatures.select("user_id").distinct().join(linked_ids, "user_id", "left")
    )
    return visitors.select(
        "user_id",
        coalesce("first_id", "user_id").alias("cluster_id"),
        coalesce("ids", lit(1)).alias("cluster_size"),
    )


def visitor_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each visitor's cookie IDs by shared IP address and device."""
    return build_identity_clusters(read_archived_views(spark, data_dir))
