"""PageRank over a table of weighted edges."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from shoptrail.operators.lookups import Lookup
from shoptrail.session import fork_session
from shoptrail.settings import SHUFFLE_PARTITIONS
from shoptrail.sources.scratch import WorkingTable, materialize

DAMPING = 0.85

# Convergence threshold for the largest relative score change in one iteration.
TOLERANCE = 1e-8

# Iterations run as one Spark job, sharing one shuffle of the links, before lineage is truncated.
_STEPS_PER_PASS = 16
# Number of final iterations in a pass used to extrapolate the start of the next pass.
_HISTORY_STEPS = 8
# Unlike plain power iteration, extrapolation may not converge, so it stops after this many passes.
_EXTRAPOLATED_PASSES = 10
_LINKS_PER_TASK = 25_000

# All iterations have the same plan and size, so they need no AQE and can share generated code.
_ITERATION_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.codegen.useIdInClassName": False,
}


def pagerank(
    edges: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute each ``node``'s ``score`` from edges with ``source``, ``target`` and ``weight``.

    Every node must appear as a target; a row with a null source only declares the node. Dangling
    nodes use the same distribution as teleportation, so the scores are proportional to the solution
    of ``mass = 1 + damping * inflow``, which avoids a global sum in each iteration.

    Edges must be pre-aggregated per pair, so a node's degree is bounded by the number of nodes.
    """
    links = WorkingTable(
        _build_transitions(materialize(edges, "edges"), damping),
        "links",
        count=count("*"),
    )
    spark = edges.sparkSession
    num_partitions = min(
        links.figures["count"] // _LINKS_PER_TASK + 1, SHUFFLE_PARTITIONS.of(spark)
    )
    iteration_session = fork_session(
        spark, {**_ITERATION_CONF, SHUFFLE_PARTITIONS.key: num_partitions}
    )
    transitions = links.rows_in(iteration_session)
    initial_masses = transitions.filter("chance = 0").select(
        "source", lit(1.0).alias("mass")
    )
    state = _run_power_iterations(initial_masses, transitions)
    num_passes = 1
    while (state.figures["largest_change"] or 0) > tolerance:
        start_masses = (
            _extrapolate_masses(state)
            if num_passes <= _EXTRAPOLATED_PASSES
            else state.rows
        )
        previous_state = state
        state = _run_power_iterations(start_masses, transitions)
        previous_state.release()
        num_passes += 1
    links.release()
    score = col("mass") / lit(state.figures["total"])
    return state.rows_in(spark).select(
        col("source").alias("node"), score.alias("score")
    )


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Return edges with their damped transition probability (``chance``), plus self-loops.

    Each node gets a zero-probability self-loop, which retains nodes without incoming edges and
    carries the node's mass history forward.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    probability = damping * col("weight") / col("outflow")
    weighted_edges = Lookup(out_weights, "outflows").onto(edges, "source")
    self_loops = edges.select("target").distinct().select("target", "target", lit(0.0))
    return weighted_edges.select("source", "target", probability.alias("chance")).union(
        self_loops
    )


def _mass_column_name(lag: int) -> str:
    return f"mass_{lag}" if lag else "mass"


def _step(masses: DataFrame, transitions: DataFrame, remembered: int) -> DataFrame:
    history_exprs = (
        f"max(if(chance = 0, {_mass_column_name(n)}, NULL)) AS {_mass_column_name(n + 1)}"
        for n in range(remembered)
    )
    contributions = transitions.join(masses.hint("shuffle_hash"), "source").groupBy(
        expr("target AS source")
    )
    return contributions.agg(
        expr("1 + sum(mass * chance) AS mass"), *map(expr, history_exprs)
    )


def _run_power_iterations(masses: DataFrame, transitions: DataFrame) -> WorkingTable:
    """Run one pass and record the inner ``products`` of its final iterations' relative deltas."""
    for steps_left in reversed(range(_STEPS_PER_PASS)):
        masses = _step(masses, transitions, remembered=_HISTORY_STEPS - steps_left)
    deltas = [
        f"try_divide({_mass_column_name(n)} - {_mass_column_name(n + 1)}, mass)"
        for n in range(_HISTORY_STEPS)
    ]
    inner_products = (
        f"sum({a} * {b})" for a, b in combinations_with_replacement(deltas, 2)
    )
    return WorkingTable(
        masses,
        "masses",
        total=F.sum("mass"),
        largest_change=expr(f"max(abs({deltas[0]}))"),
        products=expr(f"array({', '.join(inner_products)})"),
    )


def _extrapolate_masses(state: WorkingTable) -> DataFrame:
    """Return the weighted mean of recent masses that minimizes the norm of their combined deltas.

    This is reduced rank extrapolation (Sidi, 2008). It removes the slowest-decaying errors, which
    come from nodes that only link to each other, and roughly halves the number of passes.
    """
    gram_matrix = np.zeros((_HISTORY_STEPS, _HISTORY_STEPS))
    upper_triangle = np.triu_indices(_HISTORY_STEPS)
    gram_matrix[upper_triangle] = gram_matrix.T[upper_triangle] = state.figures[
        "products"
    ]
    ridge = 1e-13 * gram_matrix.trace() * np.eye(_HISTORY_STEPS)
    weights = np.linalg.solve(gram_matrix + ridge, np.ones(_HISTORY_STEPS))
    terms = (
        col(_mass_column_name(n)) * float(weight / weights.sum())
        for n, weight in enumerate(weights)
    )
    return state.rows.select("source", sum(terms).alias("mass"))
