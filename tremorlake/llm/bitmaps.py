"""Build the prefix trie for one shard of conversations using vertical bitmaps.

Bit `i` of a bitset represents the conversation with the `i`-th smallest id in the shard. Postings
map each (position, turn) to the conversations with that turn at that position. A node is a bitset
of conversations; intersecting it with the postings for the next position yields its children.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass


@dataclass(slots=True)
class Node:
    """A trie node. `first` is the lowest index in `members`; `ends` marks members that end here."""

    parent: "Node | None"
    depth: int
    first: int
    members: int
    ends: int
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0


def lowest_bit(bitset: int) -> int:
    return (bitset & -bitset).bit_length() - 1


def iter_set_bits(bitset: int) -> Iterator[int]:
    """Yield the positions of the set bits in ascending order."""
    while bitset:
        yield lowest_bit(bitset)
        bitset &= bitset - 1


def traverse_trie(sequences: Sequence[Sequence[Hashable]]) -> list[Node]:
    """Return the trie nodes for `sequences` in depth-first preorder."""
    postings = defaultdict(int)
    members_by_length = defaultdict(int)
    for index, sequence in enumerate(sequences):
        bit = 1 << index
        members_by_length[len(sequence)] |= bit
        for posting_key in enumerate(sequence):
            postings[posting_key] |= bit

    nodes = []
    stack = [(None, 0, 0, (1 << len(sequences)) - 1)]
    while stack:
        parent, depth, first_member, members = stack.pop()
        node = Node(
            parent, depth, first_member, members, members & members_by_length[depth]
        )
        nodes.append(node)
        # Look up only postings that contain a member, so no intersection is empty.
        remaining = members ^ node.ends
        while remaining:
            first_member = lowest_bit(remaining)
            child_members = remaining & postings[depth, sequences[first_member][depth]]
            stack.append((node, depth + 1, first_member, child_members))
            remaining ^= child_members
    return nodes
