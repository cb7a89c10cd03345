"""Brute-force Python reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby

import numpy as np


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def coverage_mask(size, starts, width):
    mask = [False] * size
    for start in starts:
        mask[start : start + width] = [True] * width
    return mask


def mask_to_spans(mask):
    spans, start = [], 0
    for is_set, run in groupby(mask):
        end = start + len(list(run))
        if is_set:
            spans.append((start, end))
        start = end
    return spans


def remove_repeated_words(rows, width):
    """Yield (id, word count, removed spans, remaining text) for each (id, text) row."""
    counts = Counter(
        window
        for _, text in rows
        for window in sliding_windows(split_words(text), width)
    )
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = [
            start
            for start, window in enumerate(sliding_windows(words, width))
            if counts[window] > 1
        ]
        mask = coverage_mask(len(words), duplicate_starts, width)
        remaining_text = " ".join(
            word for word, is_removed in zip(words, mask) if not is_removed
        )
        yield doc_id, len(words), mask_to_spans(mask), remaining_text


def remove_duplicate_bytes(rows, width):
    """Yield (id, byte count, removed spans, remaining bytes) for each (id, text) row."""
    first_doc_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        starts = range(len(data) - width + 1)
        duplicate_starts = [
            start
            for start in starts
            if first_doc_ids.setdefault(data[start : start + width], doc_id) < doc_id
        ]
        mask = coverage_mask(len(data), duplicate_starts, width)
        yield doc_id, len(data), mask_to_spans(mask), bytes(
            b for b, is_removed in zip(data, mask) if not is_removed
        )


def compute_base_counts(text):
    """Count words, characters in words, symbols, duplicate lines and words in repeated 8-word windows."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = sliding_windows(words, 8)
    counts = Counter(windows)
    repeated_mask = coverage_mask(
        len(words),
        [start for start, window in enumerate(windows) if counts[window] > 1],
        8,
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        sum(repeated_mask),
    )


def get_shingles(text, width):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return set(sliding_windows(words, min(width, len(words)))) if words else set()


def find_jaccard_pairs(sets, threshold):
    """Yield all id pairs whose sets have a Jaccard similarity of at least ``threshold``."""
    threshold = Fraction(str(threshold))
    for (a, left), (b, right) in combinations(sorted(sets.items()), 2):
        overlap = len(left & right)
        if overlap and Fraction(overlap, len(left) + len(right) - overlap) >= threshold:
            yield a, b


def find_cosine_pairs(vectors, threshold):
    """Return all id pairs with a cosine similarity of at least ``threshold``. Vectors must have equal length."""
    ids, matrix = list(vectors), np.array(list(vectors.values()), np.float64)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return [
        (ids[a], ids[b])
        for a, b in zip(*np.nonzero(np.triu(matrix @ matrix.T >= threshold, 1)))
    ]


def components(ids, edges):
    """Map each id to the smallest id in its connected component."""
    neighbours, component_ids = defaultdict(list), {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for root in sorted(ids):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids
