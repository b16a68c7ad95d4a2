"""Brute-force reference implementations of the corpus operators, on Python lists."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

import tiktoken
from xxhash import xxh64_intdigest

from staywise.llm.bpe import BytePairEncoding


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def whitespace_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def edit_distance(a: str, b: str, max_distance: int) -> int:
    """Return the Levenshtein distance, capped at ``max_distance + 1``, by trying every edit at the first mismatch."""
    if abs(len(a) - len(b)) > max_distance:
        return max_distance + 1
    first_mismatch = next((pos for pos, (x, y) in enumerate(zip(a, b)) if x != y), None)
    if first_mismatch is None:
        return abs(len(a) - len(b))
    return 1 + min(
        edit_distance(
            a[first_mismatch + i :], b[first_mismatch + j :], max_distance - 1
        )
        for i, j in ((1, 1), (0, 1), (1, 0))
    )


def remove_repeated_lines(
    texts: Iterable[str | None], max_distance: int = 2, min_length: int = 20
) -> list[str | None]:
    seen, cleaned = set(), []
    for text in texts:
        retained_lines = []
        for line in (text or "").split("\n"):
            thresholds = {
                other: min(
                    max_distance,
                    max(len(line), len(other)) * max_distance // min_length,
                )
                for other in seen
            }
            is_duplicate = line in seen or any(
                edit_distance(line, other, max_distance) <= threshold
                for other, threshold in thresholds.items()
            )
            retained_lines += [] if is_duplicate and line.strip() else [line]
            seen |= {line} if line.strip() else set()
        cleaned.append(None if text is None else "\n".join(retained_lines))
    return cleaned


def simhash(text: str | None, shingle_size: int = 3) -> int:
    words = whitespace_tokenize(text)
    shingles = [
        " ".join(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def smallest_reachable(
    nodes: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    roots = {node: node for node in nodes}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def hamming_groups(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b
        and ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return smallest_reachable(fingerprints, edges)


def overlap(
    text: str | None, items: Iterable[tuple], window_words: int = 10
) -> tuple[int, list[int], list]:
    """Return the text's word count, the word positions covered by a benchmark n-gram, and the matching item ids."""

    def tokenize(value: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(value))

    item_ids_by_ngram = {}
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        for start in range(max(len(item_words) - window_words + 1, bool(item_words))):
            item_ids_by_ngram.setdefault(
                tuple(item_words[start : start + window_words]), set()
            ).add(item_id)
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for size in set(map(len, item_ids_by_ngram)):
        for start in range(len(words) - size + 1):
            if ids := item_ids_by_ngram.get(tuple(words[start : start + size])):
                matched_positions.update(range(start, start + size))
                matched_ids |= ids
    return len(words), sorted(matched_positions), sorted(matched_ids - {None})


def tiktoken_for(encoding: BytePairEncoding) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=encoding.pattern,
        mergeable_ranks=dict(encoding.ranks),
        special_tokens={},
    )
