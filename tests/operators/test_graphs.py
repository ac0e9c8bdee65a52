"""Test iterative graph algorithms against direct solutions on small graphs."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import GroupedData

from shoptrail.operators import markov
from shoptrail.operators.components import connected_components
from shoptrail.operators.markov import compute_absorption_probabilities
from shoptrail.operators.pagerank import pagerank
from tests.shop import table
from tests.solutions import solve_absorption_probabilities, solve_pagerank
from tests.support import assert_rows_equal


def test_connected_components_handles_long_chains_stars_and_pairs(spark, at_any_size):
    chain = random.Random(12).sample(range(400), 400)
    star = [(1_000, leaf) for leaf in range(1_001, 1_200)]
    edges_df = table(
        spark, "a int, b int", [*pairwise(chain), *star, (-1, -2), (-2, -1), (-3, -3)]
    )
    nodes_by_component = {}
    for node, component in (
        connected_components(edges_df).select("node", "component").collect()
    ):
        nodes_by_component.setdefault(component, []).append(node)
    expected = [[-2, -1], list(range(400)), list(range(1_000, 1_200))]
    assert sorted(map(sorted, nodes_by_component.values())) == expected


def make_cyclic_transitions():
    rng = random.Random(13)
    transitions = {
        (rng.randrange(40), rng.randrange(60)): rng.randint(1, 9) for _ in range(120)
    }
    cycles = [range(50, 52), range(52, 55), range(55, 90)]
    return transitions | {
        edge: 1 for cycle in cycles for edge in pairwise([*cycle, cycle[0]])
    }


@pytest.mark.parametrize(
    "moves",
    [make_cyclic_transitions(), {(0, 1): 1, (1, 0): 1}, {(0, 1): 5}, {}],
    ids=["traps and dead ends", "one cycle", "one move", "no moves"],
)
def test_pagerank_converges_to_stationary_distribution(spark, moves):
    nodes = list(range(95))
    rows = [
        *((*edge, weight) for edge, weight in moves.items()),
        *((None, n, 1) for n in nodes),
    ]
    scores_df = pagerank(table(spark, "source int, target int, weight bigint", rows))
    assert_rows_equal(scores_df, solve_pagerank(nodes, moves).items(), tolerance=1e-7)


def test_pagerank_does_not_modify_caller_session_config(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "set", None)
    edges_df = table(spark, "source int, target int, weight bigint", [(None, 1, 1)])
    scores_df = pagerank(edges_df)
    assert scores_df.sparkSession is spark
    assert_rows_equal(scores_df, [(1, 1.0)])


def compute_absorption(spark, transitions):
    rows = [(*edge, count) for edge, count in transitions.items()]
    return compute_absorption_probabilities(
        table(spark, "source string, target string, steps bigint", rows)
    )


def random_journeys(num_states, num_journeys):
    """Return transition counts and probabilities for random walks with up to three successors per state."""
    rng = random.Random(num_states)
    transitions = Counter()
    visit_counts = Counter()
    successors = [rng.choices(range(num_states), k=3) for _ in range(num_states)]
    for _ in range(num_journeys):
        path = [rng.randrange(num_states)]
        while rng.random() < 0.9:
            path.append(rng.choice(successors[path[-1]]))
        visit_counts.update(state_names := [None, *map(str, path)])
        transitions.update(pairwise(state_names + [None] * (path[-1] % 3 == 0)))
    return transitions, {
        edge: count / visit_counts[edge[0]] for edge, count in transitions.items()
    }


@pytest.mark.parametrize("passes", ["one", "several"])
def test_absorption_matches_direct_solution_for_120_states(spark, monkeypatch, passes):
    if passes == "several":
        monkeypatch.setattr(markov, "_BLOCK_STATES", 24)
    transitions, chain = random_journeys(120, 600)
    expected = []
    goal_probs = solve_absorption_probabilities(chain)
    for state in map(str, range(120)):
        redirected_chain = {
            (s, None if t == state else t): p for (s, t), p in chain.items() if t
        }
        expected.append(
            (
                state,
                goal_probs[state],
                solve_absorption_probabilities(redirected_chain)[None],
            )
        )
    assert_rows_equal(compute_absorption(spark, transitions), expected)


def test_absorption_solves_sparse_chain_of_3000_states(spark):
    transitions, chain = random_journeys(3_000, 30_000)
    goal_probs = {
        row.state: row.to_goal
        for row in compute_absorption(spark, transitions).collect()
    }
    next_goal_probs = Counter()
    for (source, target), probability in chain.items():
        next_goal_probs[source] += probability * goal_probs.get(target, 1)
    assert len(goal_probs) == 3_000
    assert goal_probs == pytest.approx(
        {state: next_goal_probs[state] for state in goal_probs}
    )


def test_large_chain_is_not_sent_to_a_single_task(spark, monkeypatch, at_any_size):
    group_sizes = [0]
    apply_in_arrow = GroupedData.applyInArrow

    def record_group_sizes(grouped_data, *args):
        group_sizes.extend(row["count"] for row in grouped_data.count().collect())
        return apply_in_arrow(grouped_data, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", record_group_sizes)
    rare_states = [f"rare {i}" for i in range(2_000)]
    transitions = {(None, "hub"): 4, ("hub", None): 1}
    transitions |= {
        edge: 1 for state in rare_states for edge in [("hub", state), (state, "hub")]
    }
    assert_rows_equal(
        compute_absorption(spark, transitions),
        [("hub", 0.25, 1.0), *((state, 0.25, 0.2) for state in rare_states)],
    )
    assert max(group_sizes) < len(transitions) / 10


def test_absorption_handles_high_weight_cycles_and_long_paths(spark):
    transitions = {
        (None, "a"): 1,
        ("a", "b"): 10**6,
        ("b", "a"): 10**6 - 1,
        ("b", "b"): 10**9,
    }
    path = ["b", *map(str, range(300))]
    transitions |= dict.fromkeys(pairwise([*path, None]), 1)
    assert_rows_equal(
        compute_absorption(spark, transitions),
        [(s, 1.0, 1.0) for s in ["a", *path]],
        tolerance=1e-7,
    )
