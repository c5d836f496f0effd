"""Minimum-cost binary labelling of graph nodes, using Dinic's max-flow algorithm."""

from collections.abc import Iterable


def solve_min_cut(
    terminal_capacities: list[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the minimum-cost labels, breaking ties in favor of the fewest True labels.

    A positive terminal capacity is the capacity from the source, i.e. the cost of labelling the
    node False. The magnitude of a negative one is the capacity to the sink, i.e. the cost of
    labelling it True. An edge ``(u, v, weight)`` costs ``weight`` if its endpoints get different
    labels. Nodes still reachable from the source after computing the maximum flow are True.
    """
    graph = _ResidualGraph(terminal_capacities, edges)
    while True:
        levels = graph.levels()
        if not graph.push_along(levels):
            return [level >= 0 for level in levels]


class _ResidualGraph:
    """Residual flow network. Arcs are stored in pairs, so ``arc ^ 1`` is the reverse arc."""

    def __init__(
        self, terminal_capacities: list[int], edges: Iterable[tuple[int, int, int]]
    ) -> None:
        self._supply = list(terminal_capacities)
        self._arcs: list[list[int]] = [[] for _ in terminal_capacities]
        self._heads: list[int] = []
        self._room: list[int] = []
        for u, v, weight in edges:
            self._arcs[u].append(len(self._heads))
            self._arcs[v].append(len(self._heads) + 1)
            self._heads += v, u
            self._room += weight, weight

    def levels(self) -> list[int]:
        """Return each node's BFS distance from the source, or -1 if it is unreachable."""
        levels = [0 if supply > 0 else -1 for supply in self._supply]
        queue = [node for node, level in enumerate(levels) if level == 0]
        for node in queue:
            for arc in self._arcs[node]:
                if self._room[arc] and levels[self._heads[arc]] < 0:
                    levels[self._heads[arc]] = levels[node] + 1
                    queue.append(self._heads[arc])
        return levels

    def push_along(self, levels: list[int]) -> bool:
        """Push a blocking flow through the level graph; return whether any flow was pushed."""
        supply = self._supply
        heads = self._heads
        residual = self._room
        remaining_arcs = [arcs.copy() for arcs in self._arcs]
        pushed = False
        for start in range(len(supply)):
            path: list[int] = []
            while supply[start] > 0 and remaining_arcs[start]:
                node = heads[path[-1]] if path else start
                if supply[node] < 0:
                    bottleneck = min(
                        supply[start], -supply[node], *(residual[arc] for arc in path)
                    )
                    supply[start] -= bottleneck
                    supply[node] += bottleneck
                    for arc in path:
                        residual[arc] -= bottleneck
                        residual[arc ^ 1] += bottleneck
                    path, pushed = [], True
                elif not remaining_arcs[node]:
                    remaining_arcs[heads[path.pop() ^ 1]].pop()
                elif (
                    residual[arc := remaining_arcs[node][-1]]
                    and levels[heads[arc]] == levels[node] + 1
                ):
                    path.append(arc)
                else:
                    remaining_arcs[node].pop()
        return pushed
