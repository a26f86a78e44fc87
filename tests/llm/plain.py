"""Pure-Python reference implementations of the corpus operators, for small inputs."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def extract_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def sliding_windows(tokens, width: int) -> list:
    tokens = tokens if isinstance(tokens, bytes) else tuple(tokens)
    return [tokens[i : i + width] for i in range(len(tokens) - width + 1)]


def merge_spans(spans) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            start = merged[-1][0]
            end = max(end, merged.pop()[1])
        merged.append((start, end))
    return merged


def covered_length(spans) -> int:
    return sum(end - start for start, end in merge_spans(spans))


def remove_spans(tokens, spans) -> list:
    covered = {i for start, end in spans for i in range(start, end)}
    return [token for i, token in enumerate(tokens) if i not in covered]


def rank(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def find_repeated_passages(docs, width: int) -> list[list[tuple[int, int]]]:
    min_rank = defaultdict(lambda: float("inf"))
    for doc_id, text in docs:
        for window in sliding_windows(split_words(text), width):
            min_rank[window] = min(min_rank[window], rank(doc_id))
    return [
        merge_spans(
            (i, i + width)
            for i, window in enumerate(sliding_windows(split_words(text), width))
            if min_rank[window] < rank(doc_id)
        )
        for doc_id, text in docs
    ]


def find_repeated_bytes(docs, width: int) -> list[list[tuple[int, int]]]:
    doc_hashes = [
        list(map(hash, sliding_windows((text or "").encode(), width)))
        for _, text in docs
    ]
    counts = Counter(h for hashes in doc_hashes for h in hashes)
    return [
        merge_spans((i, i + width) for i, h in enumerate(hashes) if counts[h] > 1)
        for hashes in doc_hashes
    ]


def compute_quality_metrics(text: str | None) -> tuple[int, int, int, int, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(sliding_windows(words, 5))
    n_repeat_words = covered_length(
        (i, i + 5)
        for i, window in enumerate(sliding_windows(words, 5))
        if counts[window] > 1
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
    )


def shingles(text: str | None) -> frozenset:
    words = split_words(lowercase_ascii(text))
    return frozenset(sliding_windows(words, min(5, len(words))) if words else ())


def near_duplicates(docs, threshold_pct: int = 75) -> list[tuple]:
    shingle_sets, labels = [shingles(text) for _, text in docs], list(range(len(docs)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        similar_size = 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right), 1
        )
        if similar_size and labels[i] != labels[j]:
            if 100 * (n_shared := len(left & right)) >= threshold_pct * (
                len(left) + len(right) - n_shared
            ):
                labels = [
                    labels[i] if label == labels[j] else label for label in labels
                ]
    clusters = defaultdict(list)
    for (doc_id, _), label in zip(docs, labels):
        clusters[label].append(doc_id)
    min_ids = {label: min(ids, key=rank) for label, ids in clusters.items()}
    return [
        (d, len(s), min_ids[c], d == min_ids[c])
        for (d, _), s, c in zip(docs, shingle_sets, labels)
    ]


def find_contamination(docs, items, width: int = 10) -> list[tuple[list, list[str]]]:
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        if terms := extract_terms(text):
            for ngram in sliding_windows(terms, min(width, len(terms))):
                items_by_ngram[ngram].add("" if item_id is None else str(item_id))
    results = []
    for _, text in docs:
        hits = [
            (i, i + size, items_by_ngram[ngram])
            for size in set(map(len, items_by_ngram))
            for i, ngram in enumerate(sliding_windows(extract_terms(text), size))
            if ngram in items_by_ngram
        ]
        ids = sorted(set().union(*(ids for *_, ids in hits)))
        results.append((merge_spans(hit[:2] for hit in hits), ids))
    return results


def find_pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match):
        return [int(c) for c in match if c in "0123456789"]

    def is_luhn_valid(match):
        doubled = [
            d * (1 + i % 2) for i, d in enumerate(reversed(extract_digits(match)))
        ]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda m: 13 <= len(extract_digits(m)) <= 19 and is_luhn_valid(m),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
