"""An adaptive radix tree over byte strings: inner nodes grow with their children, and unbranched paths are one node."""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from typing import Any


class _Sorted:
    """Up to 16 children, found by a search in their sorted bytes."""

    __slots__ = ("labels", "nodes")

    def __init__(self) -> None:
        self.labels, self.nodes = bytearray(), []

    def get(self, label: int) -> _Node | None:
        at = self.labels.find(label)
        return self.nodes[at] if at >= 0 else None

    def put(self, label: int, node: _Node) -> _Sorted | _Indexed:
        if len(self.nodes) == 16:
            return _Indexed(self).put(label, node)
        at = bisect(self.labels, label)
        self.labels.insert(at, label)
        self.nodes.insert(at, node)
        return self

    def items(self) -> Iterator[tuple[int, _Node]]:
        return zip(self.labels, self.nodes)


class _Indexed:
    """Up to 48 children, whose places are listed by byte."""

    __slots__ = ("places", "nodes")

    def __init__(self, smaller: _Sorted) -> None:
        self.places, self.nodes = bytearray(256), list(smaller.nodes)
        for place, label in enumerate(smaller.labels, 1):
            self.places[label] = place

    def get(self, label: int) -> _Node | None:
        place = self.places[label]
        return self.nodes[place - 1] if place else None

    def put(self, label: int, node: _Node) -> _Indexed | _Direct:
        if len(self.nodes) == 48:
            return _Direct(self).put(label, node)
        self.nodes.append(node)
        self.places[label] = len(self.nodes)
        return self

    def items(self) -> Iterator[tuple[int, _Node]]:
        return ((label, self.nodes[place - 1]) for label, place in enumerate(self.places) if place)


class _Direct:
    """Any number of children, one slot for each byte."""

    __slots__ = ("nodes",)

    def __init__(self, smaller: _Indexed) -> None:
        self.nodes: list[_Node | None] = [None] * 256
        for label, node in smaller.items():
            self.nodes[label] = node

    def get(self, label: int) -> _Node | None:
        return self.nodes[label]

    def put(self, label: int, node: _Node) -> _Direct:
        self.nodes[label] = node
        return self

    def items(self) -> Iterator[tuple[int, _Node]]:
        return ((label, node) for label, node in enumerate(self.nodes) if node)


class _Node:
    """``path`` holds the bytes that every key below shares after the byte that led here."""

    __slots__ = ("path", "value", "children")

    def __init__(self, path: bytes, value: Any = None) -> None:
        self.path, self.value, self.children = path, value, None

    def add(self, label: int, node: _Node) -> None:
        self.children = (self.children or _Sorted()).put(label, node)


class RadixTree:
    """Maps byte strings to values that are not None."""

    def __init__(self) -> None:
        self._root = _Node(b"")

    def __setitem__(self, key: bytes, value: Any) -> None:
        node, at = self._root, 0
        while True:
            path = node.path
            if not key.startswith(path, at):
                pairs = zip(path, key[at : at + len(path)])
                same = next((i for i, (a, b) in enumerate(pairs) if a != b), len(key) - at)
                below = _Node(path[same + 1 :], node.value)
                below.children = node.children
                node.path, node.value, node.children = path[:same], None, None
                node.add(path[same], below)
                path = node.path
            at += len(path)
            if at == len(key):
                node.value = value
                return
            child = node.children and node.children.get(key[at])
            if child is None:
                node.add(key[at], _Node(key[at + 1 :], value))
                return
            node, at = child, at + 1

    def aligned(self, width: int) -> Iterator[tuple[int, bytes, Any]]:
        """Every prefix whose length is a multiple of ``width``, parents first and in key order.

        Each comes as the number of its parent in this listing (-1 for the empty prefix), its
        last ``width`` bytes and the value stored at it, or None. Keys must have such lengths too.
        """
        count, waiting = 1, [(self._root, b"", 0)]
        yield -1, b"", self._root.value if not self._root.path else None
        while waiting:
            node, rest, parent = waiting.pop()
            rest += node.path
            ends = len(rest) - len(rest) % width
            for at in range(0, ends, width):
                yield parent, rest[at : at + width], node.value if at + width == len(rest) else None
                parent, count = count, count + 1
            rest = rest[ends:]
            if node.children:
                waiting += [(child, rest + bytes((label,)), parent) for label, child in reversed([*node.children.items()])]
