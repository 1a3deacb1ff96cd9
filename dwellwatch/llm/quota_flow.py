"""Min-cost flow allocation of words from shared pools to per-source quotas.

Words flow from each pool to its sources, with each source capped at its quota. A pool can be read in multiple
passes, and its supply is released in steps of increasing marginal cost. This convex cost balances the load:
no pool is repeated while a less-used pool could substitute for it, directly or through a chain of reallocations.
"""

from collections import deque
from collections.abc import Hashable, Mapping

Source = Hashable
Pattern = tuple[Source, ...]

STEPS_PER_PASS = 16


def allocate_words(
    pools: Mapping[Pattern, int], quotas: Mapping[Source, int], max_passes: int
) -> dict[Pattern, dict[Source, int]]:
    """Return the number of words each pool allocates to each of its sources in a min-cost maximum flow.

    Uses the successive shortest paths algorithm. Only supply edges have a cost, so any augmenting path from
    the cheapest step that can still reach an unfilled quota is a shortest path. The flow is therefore optimal
    for any cost that increases with each step.
    """
    network = _FlowNetwork(quotas)
    for step in range(max_passes * STEPS_PER_PASS):
        for pattern, size in pools.items():
            network.supply(
                pattern,
                size * (step + 1) // STEPS_PER_PASS - size * step // STEPS_PER_PASS,
            )
    return {
        pattern: {source: network.drawn[source].get(pattern, 0) for source in pattern}
        for pattern in pools
    }


class _FlowNetwork:
    """Residual network tracking each source's remaining quota (`lacks`) and its flow from each pool (`drawn`)."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.lacks = dict(quotas)
        self.drawn: dict[Source, dict[Pattern, int]] = {source: {} for source in quotas}
        # A source with no path to an unfilled quota never regains one, so later searches can skip it.
        self._closed: set[Source] = set()

    def supply(self, pattern: Pattern, n_words: int) -> None:
        """Push up to `n_words` along augmenting paths, rerouting equal flow from each intermediate source to the next."""
        while n_words and (path := self._path(pattern)):
            reverse_edges = [
                (pool, source) for (_, source), (pool, _) in zip(path, path[1:])
            ]
            flow = min(
                n_words,
                self.lacks[path[-1][1]],
                *(self.drawn[source][pool] for pool, source in reverse_edges),
            )
            for pool, source in path:
                self.drawn[source][pool] = self.drawn[source].get(pool, 0) + flow
            for pool, source in reverse_edges:
                self.drawn[source][pool] -= flow
            self.lacks[path[-1][1]] -= flow
            n_words -= flow

    def _path(self, start: Pattern) -> list[tuple[Pattern, Source]]:
        """Find a shortest augmenting path by BFS. Return its (pool, source) edges, or an empty list if none exists."""
        queue = deque([(start, [])])
        seen_sources = set()
        seen_pools = {start}
        while queue:
            pool, path = queue.popleft()
            for source in pool:
                if self.lacks[source]:
                    return [*path, (pool, source)]
            for source in pool:
                if source not in seen_sources and source not in self._closed:
                    seen_sources.add(source)
                    next_pools = [
                        other
                        for other, flow in self.drawn[source].items()
                        if flow and other not in seen_pools
                    ]
                    seen_pools.update(next_pools)
                    queue.extend(
                        (other, [*path, (pool, source)]) for other in next_pools
                    )
        self._closed |= seen_sources
        return []
