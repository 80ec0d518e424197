"""Brute-force reference implementations of deduplication over a dict of texts keyed by id."""

from fractions import Fraction
from itertools import groupby


def _find_spans(flags):
    spans, position = [], 0
    for flag, run in groupby(flags):
        run_length = len(list(run))
        if flag:
            spans.append({"start": position, "end": position + run_length})
        position += run_length
    return spans


def without_repeated_passages(texts, window):
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        words = (text or "").encode().split()
        ngrams = [
            b" ".join(words[i : i + window]) for i in range(len(words) - window + 1)
        ]
        removal_mask = [False] * len(words)
        for i, ngram in enumerate(ngrams):
            if ngram in seen:
                removal_mask[i : i + window] = [True] * window
        seen.update(ngrams)
        deduped = b" ".join(
            word for word, is_removed in zip(words, removal_mask) if not is_removed
        )
        rows.append((doc_id, len(words), _find_spans(removal_mask), deduped.decode()))
    return rows


def without_repeated_bytes(texts, length):
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removal_mask = [False] * len(data)
        for offset in range(len(data) - length + 1):
            if data[offset : offset + length] in seen:
                removal_mask[offset : offset + length] = [True] * length
            seen.add(data[offset : offset + length])
        deduped = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        rows.append((doc_id, len(data), _find_spans(removal_mask), deduped))
    return rows


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def connected_components(ids, edges):
    labels = {node: node for node in ids}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def near_duplicate_groups(texts, shingle_size, threshold):
    sets = {doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()}
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()

    def is_similar(a, b):
        overlap = len(a & b)
        return overlap and overlap * denominator >= numerator * (
            len(a) + len(b) - overlap
        )

    edges = [
        (a, b) for a in sets for b in sets if a < b and is_similar(sets[a], sets[b])
    ]
    labels = connected_components(sets, edges)
    return [
        (doc_id, len(sets[doc_id]), labels[doc_id], doc_id == labels[doc_id])
        for doc_id in sets
    ]
