"""Brute-force reference implementations of algorithms that are hard to express in SQL."""

from __future__ import annotations

from collections import Counter
from functools import cache


def find_nearest_sources(memberships, sources) -> list[tuple[int, int, int]]:
    labels = {source: (0, source) for source in sources}
    while True:
        group_labels, frontier = {}, {}
        for member, group in memberships:
            if member in labels:
                group_labels[group] = min(
                    group_labels.get(group, labels[member]), labels[member]
                )
        for member, group in memberships:
            if member not in labels and group in group_labels:
                candidate = (group_labels[group][0] + 1, group_labels[group][1])
                frontier[member] = min(frontier.get(member, candidate), candidate)
        if not frontier:
            return [(member, *label) for member, label in labels.items()]
        labels |= frontier


def page_rank(nodes, edges, iterations: int) -> dict[int, float]:
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def first_come_first_served(
    requested_keys: dict[int, set], claimed_keys: set
) -> set[int]:
    accepted_ids = set()
    claimed_keys = set(claimed_keys)
    for request_id, keys in sorted(requested_keys.items()):
        if not keys & claimed_keys:
            accepted_ids.add(request_id)
            claimed_keys |= keys
    return accepted_ids


@cache
def edit_distance(one: str, other: str) -> int:
    if not one or not other:
        return len(one) + len(other)
    return min(
        edit_distance(one[1:], other) + 1,
        edit_distance(one, other[1:]) + 1,
        edit_distance(one[1:], other[1:]) + (one[0] != other[0]),
    )
