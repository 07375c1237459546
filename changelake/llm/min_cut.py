"""Assign binary labels to graph nodes using a minimum s-t cut."""

from collections.abc import Iterable, Sequence


def solve_min_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the node labels that minimize the total cost, resolving ties to true.

    A positive terminal capacity is an edge from the source: the cost of labelling the node false.
    A negative one is an edge to the sink, and its magnitude is the cost of labelling the node true.
    An edge (u, v, weight) costs its weight if its endpoints have different labels.

    Maximum flow is computed by repeatedly pushing excess towards the sink along shortest residual
    paths. Nodes that can no longer reach the sink form the source side of the cut.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight

    while True:
        heights = _distances_to_sink(excess, residual)
        if all(excess[node] <= 0 for node in heights):
            return [node not in heights for node in range(len(excess))]
        for node, height in reversed(heights.items()):
            for neighbour, capacity in residual[node].items():
                if (
                    excess[node] > 0
                    and capacity
                    and heights.get(neighbour) == height - 1
                ):
                    flow = min(excess[node], capacity)
                    residual[node][neighbour] -= flow
                    residual[neighbour][node] += flow
                    excess[node] -= flow
                    excess[neighbour] += flow


def _distances_to_sink(
    excess: list[int], residual: list[dict[int, int]]
) -> dict[int, int]:
    """Return each node's BFS distance to the nearest node with an unsaturated sink edge, nearest first.

    Nodes that can't reach the sink are omitted.
    """
    queue = [node for node, node_excess in enumerate(excess) if node_excess < 0]
    distances = dict.fromkeys(queue, 0)
    for node in queue:
        for neighbour in residual[node]:
            if neighbour not in distances and residual[neighbour][node]:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances
