"""Minimum-cost flow solver for redistributing data from old shards to new ones."""

from collections.abc import Sequence

import numpy as np


def solve_min_cost_flow(
    supplies: Sequence[int], capacities: Sequence[int], costs: np.ndarray
) -> np.ndarray:
    """Return the source-to-sink flow matrix that routes all supply at minimum cost.

    ``costs[i, j]`` is the integer unit cost from source ``i`` to sink ``j``. Flow is augmented
    along shortest paths in the residual network, so it stays optimal for its volume at each step.
    """
    if sum(supplies) > sum(capacities):
        raise ValueError(
            f"a capacity of {sum(capacities):,} cannot hold {sum(supplies):,}"
        )
    supply_left = np.array(supplies, np.int64)
    capacity_left = np.array(capacities, np.int64)
    flow = np.zeros((len(supply_left), len(capacity_left)), np.int64)
    while supply_left.any():
        distances, prev_source, prev_sink = _shortest_paths(
            supply_left > 0, flow > 0, costs
        )
        is_nearest = (distances == distances[capacity_left > 0].min()) & (
            capacity_left > 0
        )
        for target in np.flatnonzero(is_nearest):
            # An augmenting path alternates forward edges with reverse edges that cancel flow.
            sources, sinks = [prev_source[target]], [target]
            while (sink := prev_sink[sources[-1]]) >= 0:
                sources.append(prev_source[sink])
                sinks.append(sink)
            bottleneck = min(
                supply_left[sources[-1]],
                capacity_left[target],
                *flow[sources[:-1], sinks[1:]],
            )
            flow[sources, sinks] += bottleneck
            flow[sources[:-1], sinks[1:]] -= bottleneck
            supply_left[sources[-1]] -= bottleneck
            capacity_left[target] -= bottleneck
    return flow


def _shortest_paths(
    has_supply: np.ndarray, has_flow: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run Bellman-Ford from the sources with remaining supply. Return each sink's distance, each
    sink's predecessor source, and each source's predecessor sink (-1 at the start of a path).
    """
    source_dist = np.where(has_supply, 0.0, np.inf)
    prev_sink = np.full(len(costs), -1)
    sink_dist = np.full(costs.shape[1], np.inf)
    prev_source = np.full(costs.shape[1], -1)
    improved = has_supply
    while improved.any():
        forward = source_dist[:, None] + costs
        closer = forward.min(axis=0) < sink_dist
        sink_dist[closer], prev_source[closer] = (
            forward.min(0)[closer],
            forward.argmin(0)[closer],
        )
        reverse = np.where(has_flow, sink_dist - costs, np.inf)
        improved = reverse.min(axis=1) < source_dist
        source_dist[improved], prev_sink[improved] = (
            reverse.min(1)[improved],
            reverse.argmin(1)[improved],
        )
    return sink_dist, prev_source, prev_sink
