"""Brute-force reference implementations of the manifest, chat report and prefix trie."""

import hashlib
from collections import defaultdict


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def nulls_first_key(value) -> tuple:
    return (value is not None, value.encode() if isinstance(value, str) else value)


def leaf(*fields) -> str:
    return sha256(
        *("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)
    )


def build_merkle_tree(
    nodes: list[str], fan_out: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each input node's proof as (left, right) sibling digests."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, pos in zip(proofs, positions):
            start = pos - pos % fan_out
            proof.append(
                ("".join(nodes[start:pos]), "".join(nodes[pos + 1 : start + fan_out]))
            )
        nodes = [
            sha256(*nodes[start : start + fan_out])
            for start in range(0, len(nodes), fan_out)
        ]
        positions = [pos // fan_out for pos in positions]
    return nodes[0], proofs


def manifest(rows: list[tuple], fan_out: int = 8) -> tuple[str, list[tuple]]:
    """Return the Merkle root and a (doc_id, leaf, subroot, proof) tuple for each row.

    Input rows are (doc_id, source, lang, n_chars, text).
    """
    rows_by_lang = defaultdict(list)
    for row in sorted(
        rows, key=lambda r: (nulls_first_key(r[2]), nulls_first_key(r[0]), leaf(*r))
    ):
        rows_by_lang[row[2]].append(row)
    subtrees = [
        build_merkle_tree([leaf(*row) for row in group], fan_out)
        for group in rows_by_lang.values()
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    return root, [
        (row[0], leaf(*row), subroot, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            rows_by_lang.values(), subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def compute_root_from_proof(digest: str, proof: list[tuple[str, str]]) -> str:
    for left, right in proof:
        digest = sha256(left, digest, right)
    return digest


def group_turns_by_conversation(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    """Group (conv_id, turn, role, text) rows into ordered (role, text) turns per conversation."""
    turns_by_id = defaultdict(list)
    normalized_rows = [
        (c, nulls_first_key(n), role or "", text or "") for c, n, role, text in rows
    ]
    for conv_id, _, role, text in sorted(
        row for row in normalized_rows if row[0] is not None
    ):
        turns_by_id[conv_id].append((role, text))
    return dict(turns_by_id)


def build_chat_report(turns_by_id: dict) -> list[tuple]:
    """Return (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256) for each conversation."""
    report = []
    for conv_id, turns in turns_by_id.items():
        replies = "".join(text for role, text in turns if role == "assistant")
        turns_sha256 = sha256(*(f"{role}\n{text}\n" for role, text in turns))
        report.append(
            (conv_id, len(turns), turns_sha256, len(replies), sha256(replies))
        )
    return report


def build_trie(turns_by_id: dict) -> list[tuple]:
    """Build the conversation prefix trie and return one row per node.

    Rows are (conv_id, depth, parent, n_convs, n_children, n_leaves, saved_tokens, ends_sha256).
    """
    ids_by_prefix = defaultdict(list)
    n_children = defaultdict(int)
    for conv_id, turns in sorted(turns_by_id.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for prefix in filter(None, ids_by_prefix):
        n_children[prefix[:-1]] += 1
    n_leaves = defaultdict(int)
    saved_tokens = defaultdict(int)
    for prefix, ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            n_leaves[prefix[:depth]] += not n_children[prefix]
            saved_tokens[prefix[:depth]] += (
                (len(ids) - 1) * len(prefix[-1][1]) if prefix else 0
            )
    return [
        (
            ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(ids),
            n_children[prefix],
            n_leaves[prefix],
            saved_tokens[prefix],
            sha256(",".join(str(i) for i in ids if len(turns_by_id[i]) == len(prefix))),
        )
        for prefix, ids in ids_by_prefix.items()
    ]
