"""Absorbing Markov chains: the probability of reaching a goal, and each state's contribution.

A chain is defined by transition counts (``steps``) from ``source`` to ``target`` over complete
journeys. A null source is the start and a null target is the goal. A journey that ends anywhere
else is absorbed in the lost state.

The probability of reaching a state is its visits per journey, divided by the expected visits of a
walk that starts there. The latter comes from the diagonal of the inverse of a sparse matrix with
visit counts on its diagonal and negated transition counts elsewhere.

Each Gaussian elimination pass removes some states and redirects their transitions to the remaining
ones. Back substitution then processes the passes in reverse, computing inverse entries only for
states linked by a transition (Erisman and Tinney, 1975). This is a direct method with no need to
converge, so a crawler that loops over a few states costs no more than any other journey.

Matrices are stored in coordinate format (``source``, ``target``, ``value``) and multiplied with
joins. Only the transitions within one fixed-size block of states are collected in a single task.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    lit,
    struct,
    substr,
    when,
    xxhash64,
)

from shoptrail.functions.nulls import sum_or_zero
from shoptrail.operators.lookups import Lookup
from shoptrail.session import configure_worker_pythonpath
from shoptrail.settings import SHUFFLE_PARTITIONS
from shoptrail.sources.scratch import WorkingTable

# Number of states eliminated as a block in each pass, even if they have transitions to each other.
_BLOCK_STATES = 256

# State names are prefixed to avoid collisions with the two absorbing states.
_PREFIX, _GOAL, _LOST = ":", "goal", "lost"


def compute_absorption_probabilities(steps: DataFrame) -> DataFrame:
    """Compute absorption (``to_goal``) and hitting (``reached``) probabilities per ``state``."""
    spark = steps.sparkSession
    source = col("source")
    target = col("target")
    configure_worker_pythonpath(spark)
    flows = WorkingTable(_outgoing_transitions(steps), "flows", count=count("*"))
    passes = []
    while flows.figures["count"]:
        passes.append(_EliminationPass(flows.rows))
        flows.release()
        flows = passes[-1].remaining
    flows.release()

    goal_entry = spark.range(1, numPartitions=1).select(
        lit(_GOAL), lit(_GOAL), lit(1.0)
    )
    inverse = Lookup(goal_entry.toDF("source", "target", "value"), "inverse")
    for elimination_pass in reversed(passes):
        inverse = elimination_pass.undo(inverse)

    (num_journeys,) = (
        steps.filter(source.isNull()).agg(sum_or_zero(col("steps"))).first()
    )
    by_state = inverse.rows.filter(_is_state("source")).groupBy(
        substr(source, lit(len(_PREFIX) + 1)).alias("state")
    )
    return by_state.agg(
        sum_or_zero(when(target == _GOAL, col("value"))).alias("to_goal"),
        (1 / (num_journeys * F.sum(when(target == source, col("value"))))).alias(
            "reached"
        ),
    )


def _outgoing_transitions(steps: DataFrame) -> DataFrame:
    """Return each state's outgoing transition counts, including those to the lost state.

    Self-loops are dropped because they do not affect the probabilities.
    """
    source, target = (
        concat(lit(_PREFIX), endpoint) for endpoint in ("source", "target")
    )
    observed = steps.select(source, coalesce(target, lit(_GOAL)), "steps")
    inflow = steps.select(target, lit(_LOST), "steps")
    negated_outflow = steps.select(source, lit(_LOST), -col("steps"))
    counts = _sum_terms(
        observed.union(inflow).union(negated_outflow).toDF("source", "target", "value")
    )
    outgoing = counts.filter("source != target AND value > 0")
    return outgoing.withColumn("value", col("value").cast("double"))


class _EliminationPass:
    """One elimination pass: the ``remaining`` transitions and the factors for back substitution."""

    def __init__(self, flows: DataFrame):
        block, self._removed = _select_states_to_eliminate(flows)
        from_block = col("source").isin(block)
        to_block = col("target").isin(block)
        from_removed = self._removed.onto(flows, "source", "semi")
        from_remaining = self._removed.onto(flows, "source", "anti")
        incoming = self._removed.named("target").onto(from_remaining, "target", "semi")
        unaffected = self._removed.named("target").onto(
            from_remaining, "target", "anti"
        )

        diagonal = _sum_terms(
            from_removed.filter(~from_block).withColumn("target", col("source"))
        )
        block_flows = flows.filter(from_block).withColumn(
            "target", when(to_block, col("target"))
        )
        block_inverse = (
            _sum_terms(block_flows)
            .groupBy(lit(True))
            .applyInArrow(_invert_block, flows.schema)
        )
        removed_inverse = block_inverse.union(
            diagonal.withColumn("value", 1 / col("value"))
        )
        self._within = Lookup(removed_inverse, "inverse-of-removed")

        outgoing_t = _transpose(from_removed.filter(~to_block))
        exit_terms_t = _product_terms(
            outgoing_t, self._within.named("target", "source", "value")
        )
        self._exits = Lookup(_sum_terms(_transpose(exit_terms_t)), "exits")
        self._entries = Lookup(
            _sum_terms(_product_terms(incoming, self._within)), "entries"
        )
        fill_in = _product_terms(incoming, self._exits).filter("source != target")
        reduced_flows = _sum_terms(unaffected.union(fill_in))
        self.remaining = WorkingTable(reduced_flows, "flows", count=count("*"))

    def undo(self, inverse: Lookup) -> Lookup:
        """Back-substitute to extend the remaining states' ``inverse`` to the eliminated states.

        The result's goal column holds the absorption probabilities. ``inverse`` is released.
        """
        goal_pairs = self._removed.rows.withColumn("target", lit(_GOAL))
        outgoing_pairs = _transpose(self._entries.rows).drop("value").union(goal_pairs)
        from_removed = _sum_terms(
            _masked_product_terms(outgoing_pairs, self._exits, inverse)
        )
        extended = Lookup(inverse.rows.union(from_removed), "inverse")

        linked_pairs = (
            self._exits.rows.filter(_is_state("target"))
            .union(self._within.rows)
            .drop("value")
        )
        factors_t = (
            matrix.named("target", "source", "value")
            for matrix in (self._entries, extended)
        )
        indirect_terms = _transpose(_masked_product_terms(linked_pairs, *factors_t))
        direct_terms = self._within.named("target", "source", "factor").onto(
            self._within.rows, ["source", "target"], "semi"
        )
        result = Lookup(
            extended.rows.union(_sum_terms(indirect_terms.union(direct_terms))),
            "inverse",
        )
        for table in (
            inverse,
            extended,
            self._removed,
            self._within,
            self._exits,
            self._entries,
        ):
            table.release()
        return result


def _select_states_to_eliminate(flows: DataFrame) -> tuple[list[str], Lookup]:
    """Return the block of states with the lowest fill-in cost, and all states to eliminate.

    States outside the block are selected only if they rank below all their neighbours, so they
    share no transition with any other eliminated state.
    """
    edges = flows.filter(_is_state("target"))
    endpoints = flows.select("source", lit(True)).union(
        edges.select("target", lit(False))
    )
    cost = count_if("is_out") * count_if(~col("is_out"))
    rank = struct(cost.alias("cost"), xxhash64("state").alias("lot"), "state")
    ranks = Lookup(
        endpoints.toDF("state", "is_out").groupBy("state").agg(rank.alias("rank")),
        "ranks",
    )
    block = [
        row.state for row in ranks.rows.orderBy("rank").limit(_BLOCK_STATES).collect()
    ]
    for endpoint in ("source", "target"):
        edges = ranks.named(endpoint, f"{endpoint}_rank").onto(edges, endpoint)
    higher_cost = edges.select(
        greatest("source_rank", "target_rank")["state"].alias("state")
    )
    deferred = higher_cost.filter(~col("state").isin(block)).distinct()
    selected = ranks.rows.join(deferred, "state", "anti").select(
        col("state").alias("source")
    )
    removed = Lookup(selected, "removed-states")
    ranks.release()
    return block, removed


def _invert_block(flows: pa.Table) -> pa.Table:
    """Compute one block's inverse from its transitions. A null target means outside the block.

    Each pivot is the sum of its state's outgoing transitions, which avoids precision loss from
    subtraction (Grassmann, Taksar and Heyman, 1985).
    """
    states = pc.unique(flows["source"]).sort()
    size = len(states)
    indices = (
        pc.index_in(flows[name], states).fill_null(size)
        for name in ("source", "target")
    )
    matrix = np.hstack([np.zeros((size, size + 1)), np.eye(size)])
    matrix[tuple(index.to_numpy() for index in indices)] = flows["value"].to_numpy()
    for state in range(size):
        matrix[state, state] = 0
        matrix[state] /= matrix[state, : size + 1].sum()
        matrix += np.outer(matrix[:, state], matrix[state])
        matrix[:, state] = 0
    inverse = matrix[:, size + 1 :]
    source, target = inverse.nonzero()
    columns = [states.take(source), states.take(target), inverse[source, target]]
    return pa.table(columns, ["source", "target", "value"])


def _is_state(endpoint: str) -> Column:
    return col(endpoint).startswith(_PREFIX)


def _transpose(matrix: DataFrame) -> DataFrame:
    return matrix.select(
        col("target").alias("source"), col("source").alias("target"), "value"
    )


def _sum_terms(terms: DataFrame) -> DataFrame:
    return terms.groupBy("source", "target").agg(F.sum("value").alias("value"))


def _product_terms(left: DataFrame, right: Lookup) -> DataFrame:
    """Return the terms of a matrix product before summation."""
    df = _repartition_for_product(left).withColumnRenamed("target", "via")
    return _multiply_entries(
        _rename_columns(right, source="via", value="factor").onto(df, "via")
    )


def _masked_product_terms(pairs: DataFrame, left: Lookup, right: Lookup) -> DataFrame:
    """Return the terms of a matrix product for the given (source, target) ``pairs`` only."""
    df = _rename_columns(left, target="via").onto(
        _repartition_for_product(pairs), "source"
    )
    return _multiply_entries(
        _rename_columns(right, source="via", value="factor").onto(df, ["via", "target"])
    )


def _repartition_for_product(df: DataFrame) -> DataFrame:
    """Repartition explicitly, since join fan-out makes input size a poor guide to parallelism."""
    return df.repartition(SHUFFLE_PARTITIONS.of(df.sparkSession), "source", "target")


def _rename_columns(matrix: Lookup, **names: str) -> Lookup:
    return matrix.named(*(names.get(column, column) for column in matrix.rows.columns))


def _multiply_entries(joined: DataFrame) -> DataFrame:
    return joined.select(
        "source", "target", (col("value") * col("factor")).alias("value")
    )
