"""Brute-force reference implementations of graph algorithms."""

from collections import Counter, deque


def shortest_distances(edges, start):
    distances, queue = {start: 0}, deque([start])
    while queue:
        node = queue.popleft()
        for src, dst in edges:
            if src == node and dst not in distances:
                distances[dst] = distances[node] + 1
                queue.append(dst)
    return distances


def find_connected_component(edges, start):
    return set(shortest_distances([*edges, *((dst, src) for src, dst in edges)], start))


def all_simple_paths(edges, path):
    yield path
    for src, dst in edges:
        if src == path[-1] and dst not in path:
            yield from all_simple_paths(edges, [*path, dst])


def modularity(edges, communities):
    total_weight = sum(weight for _, _, weight in edges)
    internal_weight = sum(
        weight for a, b, weight in edges if communities[a] == communities[b]
    )
    degrees = Counter()
    for a, b, weight in edges:
        degrees[communities[a]] += weight
        degrees[communities[b]] += weight
    return internal_weight / total_weight - sum(
        (degree / (2 * total_weight)) ** 2 for degree in degrees.values()
    )


def enumerate_partitions(nodes):
    """Yield every set partition of the nodes as a mapping from node to community ID."""
    if not nodes:
        yield {}
        return
    for partition in enumerate_partitions(nodes[1:]):
        for community_id in range(len(set(partition.values())) + 1):
            yield partition | {nodes[0]: community_id}


def greedy_modularity(edges):
    """Return the modularity after greedily merging adjacent communities by largest gain."""
    partition = {node: node for edge in edges for node in edge[:2]}
    while True:
        pairs = sorted({(partition[a], partition[b]) for a, b, _ in edges})
        candidates = [
            {n: a if c == b else c for n, c in partition.items()} for a, b in pairs
        ]
        best = max(candidates, key=lambda candidate: modularity(edges, candidate))
        if modularity(edges, best) <= modularity(edges, partition):
            return modularity(edges, partition)
        partition = best
