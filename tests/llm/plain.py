"""Naive pure-Python reference implementations of the operators' exact computations."""

import heapq
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def compute_text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    def is_luhn_valid(number: str) -> bool:
        weighted_digits = "".join(
            str(int(digit) * (1 + i % 2)) for i, digit in enumerate(number[::-1])
        )
        return sum(map(int, weighted_digits)) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 16 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 8 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def count_shingles(text: str | None) -> Counter:
    tokens = words((text or "").lower())
    return Counter(tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)))


def weighted_jaccard(left: Counter, right: Counter) -> Fraction:
    intersection_size = sum(
        min(left[key], right[key]) for key in left.keys() & right.keys()
    )
    return Fraction(intersection_size, left.total() + right.total() - intersection_size)


def find_duplicate_classes(texts: dict[int, str | None]) -> dict[int, int]:
    shingles = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    sizes = {doc_id: counts.total() for doc_id, counts in shingles.items()}
    classes = {doc_id: {doc_id} for doc_id in texts}
    for left, right in combinations(sorted(texts, key=sizes.get), 2):
        is_candidate = (
            5 * sizes[left] >= 4 * sizes[right] and right not in classes[left]
        )
        if is_candidate and weighted_jaccard(
            shingles[left], shingles[right]
        ) >= Fraction(4, 5):
            merged = classes[left] | classes[right]
            classes |= dict.fromkeys(merged, merged)
    return {doc_id: min(members) for doc_id, members in classes.items()}


def compute_capped_targets(sizes: dict, weights: dict, max_repeats: int = 3) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            s: max_repeats * sizes[s]
            for s in targets
            if targets[s] > max_repeats * sizes[s]
        }
        if not newly_capped:
            return {
                source: float(target) for source, target in (targets | capped).items()
            }
        capped |= newly_capped


def compute_allocation_order(targets: dict, n_slots: int) -> list:
    """Assign each slot to a source by the Sainte-Lague method, breaking ties by source order."""
    sources, order = list(targets), []
    quotients = [
        (-target, position, 1) for position, target in enumerate(targets.values())
    ]
    heapq.heapify(quotients)
    for _ in range(n_slots):
        _, position, divisor = heapq.heappop(quotients)
        order.append(sources[position])
        heapq.heappush(
            quotients, (-targets[order[-1]] / (divisor + 2), position, divisor + 2)
        )
    return order
