"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from shoptrail.operators.lookups import Lookup
from shoptrail.sources.scratch import WorkingTable


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` with a representative node as its ``component``.

    In each round, every node selects the lowest-hashing node among itself and its neighbours, then
    merges into that node's own selection. On average this shrinks any graph, including a long
    chain, by a constant factor, so the number of rounds is logarithmic and the total work is
    proportional to that of the first round. Nodes that only have self-loops are omitted.
    """
    graph = WorkingTable(edges.filter(col("a") != col("b")).select("a", "b"), "edges")
    round_mappings: list[Lookup] = []
    while not round_mappings or graph.figures["edges"] > 0:
        round_mappings.append(_merges(graph.rows, salt=len(round_mappings)))
        contracted = WorkingTable(
            _contract_edges(graph.rows, round_mappings[-1]), "edges", edges=count("*")
        )
        graph.release()
        graph = contracted
    graph.release()

    # Compose in reverse so that each round's mapping joins only with the next round's smaller one.
    mapping = round_mappings.pop()
    for prev_mapping in reversed(round_mappings):
        mapping = _compose_mappings(prev_mapping, mapping)
    return mapping.rows.toDF("node", "component")


def _merges(edges: DataFrame, salt: int) -> Lookup:
    """Map each node (``_old``) to its representative's representative (``_new``) for one round."""

    def build_sort_key(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(salt), endpoint).alias("hash"), col(endpoint).alias("id")
        )

    endpoints = edges.select(
        explode(array("a", "b")).alias("_old"),
        least(build_sort_key("a"), build_sort_key("b")).alias("lot"),
    )
    representatives = Lookup(
        endpoints.groupBy("_old").agg(F.min("lot")["id"].alias("_new")), "picks"
    )
    return _compose_mappings(representatives, representatives)


def _remap_column(df: DataFrame, column: str, mapping: Lookup) -> DataFrame:
    """Replace ``column`` values using an old-to-new mapping, leaving unmatched values unchanged."""
    joined_df = mapping.onto(df.withColumn("_old", col(column)), "_old", "left")
    return joined_df.withColumn(column, coalesce("_new", column)).drop("_old", "_new")


def _compose_mappings(first: Lookup, second: Lookup) -> Lookup:
    """Return a mapping that applies ``first`` and then ``second``, and release both inputs."""
    remapped_df = _remap_column(first.rows.toDF("node", "image"), "image", second)
    composed = Lookup(remapped_df.toDF("_old", "_new"), "merges")
    first.release()
    second.release()
    return composed


def _contract_edges(edges: DataFrame, mapping: Lookup) -> DataFrame:
    cross_edges = _remap_column(
        _remap_column(edges, "a", mapping), "b", mapping
    ).filter(col("a") != col("b"))
    return cross_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
