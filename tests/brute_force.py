"""Brute-force reference implementations of the jobs, used to compute expected test results."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from decimal import Decimal

import numpy as np
import zstandard

from threadloom.profiles import ID_PREFIXES, Profile


def decompress(payload: bytes) -> bytes | None:
    """Decompress a Zstandard archive, returning None if it is corrupt or truncated."""
    content = b""
    while True:
        decompressor = zstandard.ZstdDecompressor(max_window_size=2**31).decompressobj()
        try:
            content += decompressor.decompress(payload)
        except zstandard.ZstdError:
            return None
        if not (payload := decompressor.unused_data):
            return content if decompressor.eof else None


def split_lines(content: bytes | None) -> list[bytes]:
    return content.removesuffix(b"\n").split(b"\n") if content else []


def decode(line: bytes) -> str | None:
    try:
        return line.decode()
    except UnicodeDecodeError:
        return None


def parse_object(line: str | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(
            line or "", parse_float=Decimal, parse_constant=reject_constant
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def coerce_value(value, sql_type: str):
    if value is None:
        return None
    if isinstance(value, (str, Decimal)):
        text = str(value)
    else:
        text = json.dumps(
            value, separators=(",", ":"), ensure_ascii=False, default=float
        )
    if sql_type == "boolean":
        return {"true": True, "1": True, "false": False, "0": False}.get(text)
    if sql_type == "bigint":
        text = {"true": "1", "false": "0"}.get(text, text)
        if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text):
            return None
        number = Decimal(text)
        return (
            int(number)
            if -(2**63) <= number < 2**63 and number == int(number)
            else None
        )
    return text


def parse_typed_rows(lines: Iterable[str | None], profile: Profile) -> list[dict]:
    rows = []
    for record in map(parse_object, lines):
        if record is None or (profile.prefixed_ids and record.get("id") is None):
            continue
        row = {
            field.name: coerce_value(record.get(field.name), field.type)
            for field in profile.fields
        }
        if profile.prefixed_ids:
            row["id"] = ID_PREFIXES[profile.kind] + row["id"]
        rows.append(row)
    return rows


def read_archive_lines(
    archives: Iterable[Mapping], kind: str
) -> list[tuple[str, str | None]]:
    """Return (file, line) pairs from archives of the given kind, skipping corrupt archives."""
    return [
        (archive["file"], decode(line))
        for archive in archives
        if archive["file"].endswith(f"_{kind}.zst")
        for line in split_lines(decompress(archive["payload"]))
    ]


def merge(rows: Iterable[Mapping]) -> dict[str, dict]:
    merged = defaultdict(dict)
    for row in rows:
        for column, value in row.items():
            values = [
                v for v in (value, merged[row["id"]].get(column)) if v is not None
            ]
            merged[row["id"]][column] = max(values, default=None)
    return dict(merged)


def count_replies(
    submissions: Iterable[Mapping], comments: Iterable[Mapping]
) -> Counter:
    """Count replies for each (author, parent author) pair."""
    comments = merge(comments)
    parents = comments | merge(submissions)
    pairs = (
        (comment["author"], parents.get(comment["parent_id"], {}).get("author"))
        for comment in comments.values()
    )
    return Counter(pair for pair in pairs if len({*pair} - {None, "[deleted]"}) == 2)


def build_adjacency(edges: Iterable[tuple[str, str]]) -> dict[str, set[str]]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    return dict(adjacency)


def connected_components(edges: Iterable[tuple[str, str]]) -> dict[str, str]:
    """Map each node to the smallest node ID in its connected component."""
    adjacency, components = build_adjacency(edges), {}
    for start in sorted(adjacency):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = start
                stack += adjacency[node]
    return components


def core_numbers(adjacency: Mapping[str, set[str]]) -> dict[str, int]:
    remaining, cores, k = set(adjacency), {}, 0
    while remaining:
        low_degree = {
            node for node in remaining if len(adjacency[node] & remaining) <= k
        }
        cores |= dict.fromkeys(low_degree, k)
        remaining, k = remaining - low_degree, k + (not low_degree)
    return cores


def shortest_distances(
    adjacency: Mapping[str, set[str]], sources: Iterable[str]
) -> dict[str, tuple[int, str]]:
    visited = frontier = {
        source: (0, source) for source in sources if source in adjacency
    }
    while frontier:
        candidates = sorted(
            (hops + 1, src, dst)
            for n, (hops, src) in frontier.items()
            for dst in adjacency[n]
        )
        frontier = {
            dst: (hops, src)
            for hops, src, dst in reversed(candidates)
            if dst not in visited
        }
        visited = visited | frontier
    return visited


def pagerank(weights: Mapping[tuple[str, str], int]) -> dict[str, float]:
    node_index = {author: i for i, author in enumerate(build_adjacency(weights))}
    n_nodes = len(node_index)
    transitions = np.zeros((n_nodes, n_nodes))
    for (src, dst), weight in weights.items():
        transitions[node_index[dst], node_index[src]] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    ranks = np.linalg.solve(
        np.eye(n_nodes) - 0.85 * transitions / transitions.sum(axis=0),
        np.full(n_nodes, 0.15 / n_nodes),
    )
    return dict(zip(node_index, ranks))


def modularity(
    weights: Mapping[tuple[str, str], int], communities: Mapping[str, object]
) -> float:
    total = sum(weights.values())
    internal_weight = 0
    volumes = Counter()
    for (src, dst), weight in weights.items():
        internal_weight += weight * (communities[src] == communities[dst])
        volumes[communities[src]] += weight
        volumes[communities[dst]] += weight
    return internal_weight / total - sum(
        (volume / 2 / total) ** 2 for volume in volumes.values()
    )
