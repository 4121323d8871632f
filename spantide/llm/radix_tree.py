"""An adaptive radix tree over keys of equal-width parts.

Inner nodes hold their children in a layout that grows with their number: sorted bytes for
up to 16, an index of 256 places into a list for up to 48, and a list of 256 beyond.  A run
of bytes without a branch or an end is one node (path compression).
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections.abc import Iterator

SMALL, MEDIUM = 16, 48


class Node:
    """The bytes that lead here from the parent's branch, how many keys end or pass on here, and the children."""

    __slots__ = ("path", "ends", "least", "bytes", "children")

    def __init__(self, path: bytes):
        self.path, self.ends, self.least = path, 0, None
        #: Up to SMALL children: their sorted first bytes.  Up to MEDIUM: each byte's place among the children, or MEDIUM.  Then None.
        self.bytes: bytearray | None = bytearray()
        self.children: list[Node | None] = []

    def child(self, byte: int) -> Node | None:
        if self.bytes is None:
            return self.children[byte]
        if len(self.bytes) == 256:
            at = self.bytes[byte]
            return None if at == MEDIUM else self.children[at]
        at = bisect_left(self.bytes, byte)
        return self.children[at] if at < len(self.bytes) and self.bytes[at] == byte else None

    def put(self, byte: int, node: Node) -> None:
        """Add a child or replace it, in the next larger layout if this one is full."""
        if self.bytes is None:
            self.children[byte] = node
        elif len(self.bytes) == 256:
            at = self.bytes[byte]
            if at != MEDIUM:
                self.children[at] = node
            elif len(self.children) < MEDIUM:
                self.bytes[byte] = len(self.children)
                self.children.append(node)
            else:
                self.children = [None if at == MEDIUM else self.children[at] for at in self.bytes]
                self.bytes = None
                self.children[byte] = node
        else:
            at = bisect_left(self.bytes, byte)
            if at < len(self.bytes) and self.bytes[at] == byte:
                self.children[at] = node
            elif len(self.bytes) < SMALL:
                self.bytes.insert(at, byte)
                self.children.insert(at, node)
            else:
                places = bytearray([MEDIUM]) * 256
                for i, b in enumerate(self.bytes):
                    places[b] = i
                self.bytes = places
                self.put(byte, node)

    def below(self) -> Iterator[Node]:
        return (child for child in self.children if child is not None)


class RadixTree:
    """Counts keys and keeps the least value of those below each part's end."""

    def __init__(self, width: int):
        self.width, self.root = width, Node(b"")

    def add(self, key: bytes, value: int | None) -> None:
        """Insert a key, one part or more or none; ``value`` belongs to it."""
        node, parent, at = self.root, None, 0
        while True:
            rest = key[at : at + len(node.path)]
            if rest != node.path:
                # split the node where the key leaves it; at least the branch's byte is shared
                shared = len(os.path.commonprefix([rest, node.path]))
                upper = Node(node.path[:shared])
                parent.put(upper.path[0], upper)
                node.path = node.path[shared:]
                upper.put(node.path[0], node)
                node = upper
            at += len(node.path)
            if at == len(key):
                break
            child = node.child(key[at])
            if child is None:
                child = Node(key[at:])
                node.put(key[at], child)
                node = child
                break
            node, parent = child, node
        node.ends += 1
        if node.least is None or (value is not None and value < node.least):
            node.least = value

    def parts(self) -> Iterator[tuple[int, bytes, int, int | None]]:
        """Every distinct sequence of whole parts, before those that continue it.

        Gives its number of parts, the last part, how many keys start with it, and their
        least value; the empty sequence comes first.  Bytes where keys part ways inside a part give nothing.
        """
        order, stack = [], [self.root]
        while stack:
            node = stack.pop()
            order.append(node)
            stack.extend(node.below())
        totals: dict[int, tuple[int, int | None]] = {}
        for node in reversed(order):
            count, least = node.ends, node.least
            for child in node.below():
                more, value = totals[id(child)]
                count += more
                if value is not None and (least is None or value < least):
                    least = value
            totals[id(node)] = count, least
        yield 0, b"", *totals[id(self.root)]
        below = [(self.root, 0, b"")]
        while below:
            node, depth, begun = below.pop()
            count, least = totals[id(node)]
            reached = begun + node.path
            for start in range(0, len(reached) - self.width + 1, self.width):
                depth += 1
                yield depth, reached[start : start + self.width], count, least
            begun = reached[len(reached) - len(reached) % self.width :]
            below.extend((child, depth, begun) for child in node.below())
