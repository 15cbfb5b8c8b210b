"""An adaptive radix tree over byte strings.

A node holds the bytes that lead to it from its parent (path compression) and
lists its children in one of three layouts, depending on how many it has:
sorted branch bytes beside the children, a table from bytes to children, or one
place for every byte.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from typing import Any

SORTED, INDEXED = 16, 48


class Node:
    __slots__ = ("label", "value", "branches", "children")

    def __init__(self, label: bytes, value: Any = None):
        self.label, self.value = label, value
        self.branches: bytearray | None = bytearray()
        self.children: list[Node | None] = []

    def child(self, byte: int) -> Node | None:
        if self.branches is None:
            return self.children[byte]
        if len(self.branches) == 256:
            at = self.branches[byte]
            return self.children[at - 1] if at else None
        at = self.branches.find(byte)
        return self.children[at] if at >= 0 else None

    def put(self, node: Node) -> None:
        """Add a child, or replace the one that starts with the same byte."""
        byte = node.label[0]
        if self.branches is None:
            self.children[byte] = node
        elif len(self.branches) == 256:
            if at := self.branches[byte]:
                self.children[at - 1] = node
            elif len(self.children) < INDEXED:
                self.children.append(node)
                self.branches[byte] = len(self.children)
            else:
                self.children = [self.child(b) for b in range(256)]
                self.children[byte], self.branches = node, None
        elif (at := self.branches.find(byte)) >= 0:
            self.children[at] = node
        elif len(self.children) < SORTED:
            at = bisect(self.branches, byte)
            self.branches.insert(at, byte)
            self.children.insert(at, node)
        else:
            table = bytearray(256)
            for at, known in enumerate(self.branches, 1):
                table[known] = at
            self.branches = table
            self.put(node)

    def in_order(self) -> Iterator[Node]:
        """The children by their first byte."""
        if self.branches is not None and len(self.branches) == 256:
            return (self.children[at - 1] for at in self.branches if at)
        return (node for node in self.children if node)


def _shared(label: bytes, key: bytes, start: int) -> int:
    if key.startswith(label, start):
        return len(label)
    return next((i for i, (a, b) in enumerate(zip(label, key[start:start + len(label)])) if a != b),
                len(key) - start)


def insert(root: Node, key: bytes, value: Any) -> None:
    """Store `value`, which is not None, under `key`."""
    node, at = root, 0
    while at < len(key):
        child = node.child(key[at])
        if child is None:
            node.put(Node(key[at:], value))
            return
        same = _shared(child.label, key, at)
        if same < len(child.label):
            fork = Node(child.label[:same])
            child.label = child.label[same:]
            fork.put(child)
            node.put(fork)
            child = fork
        node, at = child, at + same
    node.value = value


def top_down(root: Node) -> list[tuple[Node, int, int]]:
    """Every node after its parent, with its parent's place in the list and the
    number of bytes above it; the root's are -1 and 0."""
    found, left = [], [(root, -1, 0)]
    while left:
        node, parent, above = left.pop()
        place = len(found)
        found.append((node, parent, above))
        left += [(child, place, above + len(node.label)) for child in node.in_order()]
    return found
