"""A parsed page mapped to its site style tree, with helpers for subtree aggregation and flag propagation."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class NodeImportance(NamedTuple):
    """Site-level statistics for a node: style count, variation in style and content, and mean text length."""

    styles: int
    presentation: float
    content: float
    characters: float


UNIQUE_NODE_IMPORTANCE = NodeImportance(1, 1.0, 1.0, 0.0)


@dataclass
class Page:
    """A ``PageTree`` whose elements are mapped to their ``nodes`` in the site style tree."""

    parents: Sequence[int]
    roles: Sequence[int]
    nodes: Sequence[int]
    texts: Sequence[str]
    owners: Sequence[int]
    linked: Sequence[int]

    def __post_init__(self) -> None:
        self.elements = range(len(self.parents))
        self.children: list[list[int]] = [[] for _ in self.elements]
        for element in self.elements[1:]:
            self.children[self.parents[element]].append(element)

    def own_totals(self, block_values: Sequence[float]) -> list[float]:
        """Sum ``block_values`` over the text blocks that belong directly to each element."""
        totals = [0] * len(self.parents)
        for owner, value in zip(self.owners, block_values):
            totals[owner] += value
        return totals

    def branch_totals(self, block_values: Sequence[float]) -> list[float]:
        """Sum ``block_values`` over all text blocks in each element's subtree."""
        totals = self.own_totals(block_values)
        for element in self.elements[:0:-1]:
            totals[self.parents[element]] += totals[element]
        return totals

    def ancestry(self, element: int) -> Iterator[int]:
        """Yield an element and its ancestors, excluding the root."""
        while element:
            yield element
            element = self.parents[element]

    def within(self, mask: Sequence[bool]) -> list[bool]:
        """Return, for each element, whether it or any ancestor is set in ``mask``."""
        subtree_mask = list(mask)
        for element in self.elements[1:]:
            subtree_mask[element] = (
                subtree_mask[element] or subtree_mask[self.parents[element]]
            )
        return subtree_mask

    def count_blocks(self, mask: Sequence[bool]) -> list[int]:
        """Count the text blocks in each element's subtree whose owner is set in ``mask``."""
        return self.branch_totals([mask[owner] for owner in self.owners])
