"""Merge page trees into a single wrapper using simple tree matching (Yang, 1991)."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import accumulate, pairwise, takewhile
from operator import eq
from typing import NamedTuple

import numpy as np

from claimsieve.llm.html_tree import Node


@dataclass(eq=False)
class Slot:
    """A position in the wrapper, with its aligned page nodes and the node count for each text."""

    tag: str
    names: frozenset[str] = frozenset()
    children: list[Slot] = field(default_factory=list)
    fillers: list[Node] = field(default_factory=list)
    text_counts: Counter = field(default_factory=Counter)


class Shape(NamedTuple):
    """The structure of a tree, excluding its text content."""

    tag: str
    names: frozenset[str]
    children: Shapes


Shapes = tuple[Shape, ...]


def align(node: Node, slot: Slot, node_to_slot: dict[Node, Slot]) -> None:
    """Assign each node of a tree to a wrapper slot, adding new slots for unmatched nodes."""
    node_to_slot[node] = slot
    slot.fillers.append(node)
    slot.text_counts.update(set(node.texts))
    merged = []
    for child, child_slot in _best_alignment(node.children, slot.children):
        merged.append(child_slot or Slot(child.tag, child.names))
        if child:
            align(child, merged[-1], node_to_slot)
    slot.children = merged


def _best_alignment(
    nodes: list[Node], slots: list[Slot]
) -> list[tuple[Node | None, Slot | None]]:
    """Pair the siblings' common prefix and suffix, then align the rest by dynamic programming."""
    if [(n.tag, n.names) for n in nodes] == [(s.tag, s.names) for s in slots]:
        return list(zip(nodes, slots))
    left = tuple(map(_shape, nodes))
    right = tuple(map(_shape, slots))
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(left[::-1], right[::-1])
    min_len = min(len(nodes), len(slots))
    if prefix_len + suffix_len > min_len:
        prefix_len = _best_split(nodes, slots, min_len - suffix_len, prefix_len)
        suffix_len = min_len - prefix_len
    n = len(nodes) - suffix_len
    m = len(slots) - suffix_len
    middle = _backtrack_alignment(
        nodes[prefix_len:n],
        slots[prefix_len:m],
        _iter_score_rows(left[prefix_len:n], right[prefix_len:m]),
    )
    return [*zip(nodes[:prefix_len], slots), *middle, *zip(nodes[n:], slots[m:])]


def _shape(tree: Node | Slot) -> Shape:
    return Shape(tree.tag, tree.names, tuple(map(_shape, tree.children)))


def _common_prefix_length(left: Shapes, right: Shapes) -> int:
    return sum(takewhile(bool, map(eq, left, right)))


def _best_split(
    nodes: list[Node], slots: list[Slot], min_prefix: int, max_prefix: int
) -> int:
    """Return the prefix length that maximises text matches when the prefix and suffix overlap."""
    min_len = min(len(nodes), len(slots))

    def count_matches(i: int) -> int:
        return _count_text_matches(nodes[i], slots[i])

    gains = accumulate(
        (
            count_matches(i) - count_matches(i - min_len)
            for i in range(min_prefix, max_prefix)
        ),
        initial=0,
    )
    return max(zip(gains, range(min_prefix, max_prefix + 1)))[1]


def _count_text_matches(node: Node, slot: Slot) -> int:
    """Count previous occurrences of a tree's texts in a slot of the same shape."""
    root_matches = sum(slot.text_counts[text] for text in node.texts)
    return root_matches + sum(map(_count_text_matches, node.children, slot.children))


def _similarity(one: Shape, other: Shape) -> int:
    """Score the best node matching that preserves ancestry and sibling order.

    Each matched pair scores 1, or 2 if its names are equal. Sibling lists with identical tags and
    names are paired by position, skipping the search.
    """
    if one.tag != other.tag:
        return 0
    score = 2 if one.names == other.names else 1
    left = one.children
    right = other.children
    if not left or not right:
        return score
    if [shape[:2] for shape in left] == [shape[:2] for shape in right]:
        return score + sum(map(_similarity, left, right))
    return score + max(int(row[-1]) for row in _iter_score_rows(left, right))


def _iter_score_rows(left: Shapes, right: Shapes) -> Iterator[np.ndarray]:
    """Yield score matrix rows; cell (i, j) is the best score for ``left[:i]`` and ``right[:j]``."""
    shape_to_id: dict[Shape, int] = {}
    shape_ids = np.array(
        [shape_to_id.setdefault(shape, len(shape_to_id)) for shape in right], np.intp
    )

    @lru_cache
    def get_similarities(shape: Shape) -> np.ndarray:
        return np.array(
            [_similarity(shape, candidate) for candidate in shape_to_id], np.int64
        )[shape_ids]

    row = np.zeros(len(right) + 1, np.int64)
    yield row
    for shape in left:
        prev_row, row = row, row.copy()
        np.maximum.accumulate(
            np.maximum(prev_row[1:], prev_row[:-1] + get_similarities(shape)),
            out=row[1:],
        )
        yield row


def _backtrack_alignment(
    nodes: list[Node], slots: list[Slot], scores: Iterator[np.ndarray]
) -> list[tuple[Node | None, Slot | None]]:
    """Backtrack to recover the best alignment, storing two bits per cell: skip slot, skip node."""
    skip_masks = [
        (_pack_bits(row[1:] == row[:-1]), _pack_bits(row[1:] == prev_row[1:]))
        for prev_row, row in pairwise(scores)
    ]
    i, j, pairs = len(nodes), len(slots), []
    while i or j:
        if not i or (j and skip_masks[i - 1][0] >> (j - 1) & 1):
            j -= 1
            pairs.append((None, slots[j]))
        elif not j or skip_masks[i - 1][1] >> (j - 1) & 1:
            i -= 1
            pairs.append((nodes[i], None))
        else:
            i, j = i - 1, j - 1
            pairs.append((nodes[i], slots[j]))
    return pairs[::-1]


def _pack_bits(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")
