"""An adaptive radix tree over byte strings, read out as a tree of fixed-width steps."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import Any


class Small:
    """Up to ``room`` children beside their sorted bytes."""

    __slots__ = ("room", "bytes", "nodes")

    def __init__(self, room: int = 4):
        self.room, self.bytes, self.nodes = room, bytearray(), []

    def get(self, byte: int) -> "Node | None":
        at = self.bytes.find(byte)
        return self.nodes[at] if at >= 0 else None

    def put(self, byte: int, node: "Node") -> "Small | Indexed":
        """Add a child; returns the layout that holds it, a larger one if this is full."""
        if len(self.nodes) == self.room:
            larger = Small(16) if self.room == 4 else Indexed()
            for old, child in zip(self.bytes, self.nodes):
                larger.put(old, child)
            return larger.put(byte, node)
        at = bisect_left(self.bytes, byte)
        self.bytes.insert(at, byte)
        self.nodes.insert(at, node)
        return self

    def __iter__(self) -> Iterator["Node"]:
        return iter(self.nodes)


class Indexed:
    """Up to 48 children, found by an index of all 256 bytes."""

    __slots__ = ("index", "nodes")

    def __init__(self):
        self.index, self.nodes = bytearray(256), []

    def get(self, byte: int) -> "Node | None":
        at = self.index[byte]
        return self.nodes[at - 1] if at else None

    def put(self, byte: int, node: "Node") -> "Indexed | Direct":
        if len(self.nodes) == 48:
            larger = Direct()
            for old in range(256):
                if self.index[old]:
                    larger.put(old, self.nodes[self.index[old] - 1])
            return larger.put(byte, node)
        self.nodes.append(node)
        self.index[byte] = len(self.nodes)
        return self

    def __iter__(self) -> Iterator["Node"]:
        return (self.nodes[at - 1] for at in self.index if at)


class Direct:
    """A place for each of the 256 bytes."""

    __slots__ = ("nodes",)

    def __init__(self):
        self.nodes: list[Node | None] = [None] * 256

    def get(self, byte: int) -> "Node | None":
        return self.nodes[byte]

    def put(self, byte: int, node: "Node") -> "Direct":
        self.nodes[byte] = node
        return self

    def __iter__(self) -> Iterator["Node"]:
        return (n for n in self.nodes if n is not None)


class Node:
    """``path`` holds the bytes between the one that leads here and the next
    branch; ``value`` belongs to the key that ends here, if one does."""

    __slots__ = ("path", "value", "children")

    def __init__(self, path: bytes, value: Any = None, children: Small | Indexed | Direct | None = None):
        self.path, self.value = path, value
        self.children = Small() if children is None else children


def _shared(a: bytes, b: bytes) -> int:
    """The length of the longest common start."""
    size = min(len(a), len(b))
    apart = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (apart.bit_length() + 7) // 8


class RadixTree:
    def __init__(self):
        self.root = Node(b"")

    def insert(self, key: bytes, value: Any) -> None:
        node, at = self.root, 0
        while True:
            if not key.startswith(node.path, at):  # the key leaves the path, or ends on it
                same = _shared(node.path, key[at:at + len(node.path)])
                rest = Node(node.path[same + 1:], node.value, node.children)
                branch = node.path[same]
                node.path, node.value, node.children = node.path[:same], None, Small()
                node.children = node.children.put(branch, rest)
            at += len(node.path)
            if at == len(key):
                node.value = value
                return
            child = node.children.get(key[at])
            if child is None:
                node.children = node.children.put(key[at], Node(key[at + 1:], value))
                return
            node, at = child, at + 1

    def bottom_up(self) -> Iterator[tuple[Node, int, int]]:
        """Every node after its children, with the depths in bytes where its own
        part of the key begins (the byte that leads to it included) and ends."""
        order, stack = [], [(self.root, 0, len(self.root.path))]
        while stack:
            node, start, end = stack.pop()
            order.append((node, start, end))
            stack.extend((child, end, end + 1 + len(child.path)) for child in node.children)
        return reversed(order)
