"""Single-machine reference implementations shared by several tests."""

import re
from itertools import combinations


def min_node_by_component(edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def shingles(text: str | None, size: int = 5) -> frozenset:
    words = re.findall(r"\w+", (text or "").lower())
    return frozenset(
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    )


def find_similar_pairs(texts, threshold: float = 0.8) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of each pair of texts at or above the threshold, keyed by their indices."""
    pairs = {}
    for (i, left), (j, right) in combinations(enumerate(map(shingles, texts)), 2):
        if (
            left
            and right
            and min(len(left), len(right)) / max(len(left), len(right)) >= threshold
        ):
            n_shared = len(left & right)
            if (jaccard := n_shared / (len(left) + len(right) - n_shared)) >= threshold:
                pairs[i, j] = jaccard
    return pairs
