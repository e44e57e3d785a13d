"""Brute-force reference implementations of the corpus operators, over lists of ``(doc_id, text)``."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations


def sha256(value):
    return hashlib.sha256(
        value if isinstance(value, bytes) else value.encode()
    ).hexdigest()


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def contamination(docs, items, width=13):
    """Yield (id, word count, matched word count, matched item count, item id digest, contaminated) per document."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - width + 1, bool(words))):
            ngram_index[words[start : start + width]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    hit_positions.update(range(start, start + length))
                    item_ids |= ngram_index[words[start : start + length]] - {None}
        digest = sha256(",".join(sorted(map(str, item_ids))))
        yield doc_id, len(words), len(hit_positions), len(item_ids), digest, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def without_repeats(docs, width=200):
    """Remove duplicate substrings, yielding (id, byte count, removed spans, remaining bytes) per document."""
    texts = [(text or "").encode() for _, text in docs]
    counts = Counter(
        text[start : start + width]
        for text in texts
        for start in range(len(text) - width + 1)
    )
    for (doc_id, _), text in zip(docs, texts):
        mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if counts[text[start : start + width]] > 1:
                mask[start : start + width] = b"\x01" * width
        spans = [match.span() for match in re.finditer(b"\x01+", mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, masked in zip(text, mask) if not masked
        )


def shingles(text, width=5):
    words = tuple(re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text)))
    return {
        words[start : start + width]
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def near_duplicates(docs, threshold_pct):
    """Return (id, shingle count, lowest id in its connected component, whether the ids match) per document."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in docs}
    component = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        sizes = sorted((len(left_set), len(right_set)))
        if (
            100 * sizes[0] >= threshold_pct * sizes[1] > 0
            and component[left_id] != component[right_id]
        ):
            n_shared = len(left_set & right_set)
            if 100 * n_shared >= threshold_pct * (sum(sizes) - n_shared):
                low, high = sorted((component[left_id], component[right_id]))
                component = {
                    doc_id: low if root == high else root
                    for doc_id, root in component.items()
                }
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in component.items()
    ]


def find_certain_spans(text):
    """Return ``(kind, start, end)`` for each well-formed email, IP address, card number and phone number."""

    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value):
        luhn_terms = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return (
            13 <= len(extract_digits(value)) <= 19
            and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(float, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
