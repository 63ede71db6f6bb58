"""Brute-force reference implementations of the algorithms, for small inputs."""

from __future__ import annotations


def allocate_in_order(sources, targets):
    """Allocate sources to targets in FIFO order. Both are lists of ``(id, amount)`` pairs."""
    capacity = dict(targets)
    for source_id, remaining in sources:
        for target_id in capacity:
            allocated = min(remaining, capacity[target_id])
            if allocated > 0:
                remaining -= allocated
                capacity[target_id] -= allocated
                yield source_id, target_id, allocated, remaining, capacity[target_id]


def find_connected_components(edges) -> dict:
    """Given ``(node, link)`` pairs, map each node to the lowest node reachable via shared links."""
    labels = {node: node for node, _ in edges}
    while True:
        link_labels = {}
        for node, link in edges:
            link_labels[link] = min(labels[node], link_labels.get(link, node))
        updates = {
            node: link_labels[link]
            for node, link in edges
            if link_labels[link] < labels[node]
        }
        if not updates:
            return labels
        labels.update(updates)


def edit_distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for char_a in a:
        row = [prev_row[0] + 1]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
        prev_row = row
    return prev_row[-1]
