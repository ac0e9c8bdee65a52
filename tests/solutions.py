"""Dense-matrix reference implementations for validating the distributed algorithms."""

import numpy as np


def _solve_linear_system(matrix, rhs):
    """Solve by Gauss-Jordan elimination. Assumes diagonal dominance, so no pivoting is needed."""
    augmented = np.column_stack([matrix, rhs])
    for i in range(len(augmented)):
        pivot_row = augmented[i] / augmented[i, i]
        augmented -= augmented[:, [i]] * pivot_row
        augmented[i] = pivot_row
    return augmented[:, -1]


def solve_pagerank(nodes, edge_weights, damping=0.85):
    """Compute PageRank for ``nodes``; ``edge_weights`` maps (source, target) pairs to weights."""
    node_index = {node: i for i, node in enumerate(nodes)}
    num_nodes = len(nodes)
    transition_matrix = np.zeros((num_nodes, num_nodes))
    for (source, target), weight in edge_weights.items():
        transition_matrix[node_index[target], node_index[source]] = weight
    transition_matrix[:, transition_matrix.sum(axis=0) == 0] = 1
    transition_matrix *= damping / transition_matrix.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(num_nodes) - transition_matrix,
        np.full(num_nodes, (1 - damping) / num_nodes),
    )
    return dict(zip(nodes, scores.tolist(), strict=True))


def solve_absorption_probabilities(transitions):
    """Compute each state's probability of reaching the absorbing goal state.

    ``None`` denotes the start state as a source and the goal state as a target.
    """
    states = list({None, *(state for pair in transitions for state in pair)})
    transient_matrix = np.zeros((len(states), len(states)))
    exit_probabilities = np.zeros(len(states))
    for (source, target), probability in transitions.items():
        if target is None:
            exit_probabilities[states.index(source)] = probability
        else:
            transient_matrix[states.index(source), states.index(target)] = probability
    probabilities = _solve_linear_system(
        np.eye(len(states)) - transient_matrix, exit_probabilities
    )
    return dict(zip(states, probabilities.tolist(), strict=True))
