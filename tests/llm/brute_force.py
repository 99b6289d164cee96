"""Brute-force reference implementations of the operators."""

import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text, width=5):
    words = split_words((text or "").translate(_ASCII_LOWERCASE_MAP))
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def components(nodes, edges):
    """Map each node to the smallest node id in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def find_jaccard_components(documents, threshold="0.8", width=5):
    """Return (id, shingle count, component) rows by scoring every pair that shares a shingle."""
    shingle_sets = {doc_id: get_shingles(text, width) for doc_id, text in documents}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    edges = [
        (src, dst)
        for (src, dst), overlap in overlaps.items()
        if denominator * overlap
        >= numerator * (len(shingle_sets[src]) + len(shingle_sets[dst]) - overlap)
    ]
    labels = components(shingle_sets, edges)
    return sorted(
        (doc_id, len(shingles), labels[doc_id])
        for doc_id, shingles in shingle_sets.items()
    )


def remove_duplicate_substrings(documents, window=20):
    """Return (id, word count, removed word count, deduplicated text) rows, scanning in id order."""
    seen, rows = set(), []
    for doc_id, text in sorted(documents):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = " ".join(words[start : start + window])
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        rows.append((doc_id, len(words), len(removed_positions), deduped_text))
    return rows


def find_nearest_neighbors(vectors, query_index, k):
    """Return the top ``k`` other row indices by inner product, breaking ties by lowest index."""
    order = np.argsort(-(vectors * vectors[query_index]).sum(axis=1), kind="stable")
    return order[order != query_index][:k].tolist()


def find_cosine_components(vectors, threshold=0.9):
    """Return (row index, degree, component, keep flag) rows from all-pairs cosine similarity."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    np.fill_diagonal(adjacency, False)
    labels = components(range(len(vectors)), np.argwhere(adjacency).tolist())
    degrees = adjacency.sum(axis=1).tolist()
    return [(i, degree, labels[i], labels[i] == i) for i, degree in enumerate(degrees)]
