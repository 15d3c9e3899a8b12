"""Slow and obvious versions of the operators, to compare with."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def find_benchmark_hits(
    docs: list[tuple], items: list[tuple], window: int
) -> list[tuple]:
    """Per document: id, number of words, number of hit words, and the items that occur."""

    def words(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    owners = defaultdict(set)
    for item_id, text in items:
        if item := words(text):
            for start in range(max(1, len(item) - window + 1)):
                owners[tuple(item[start : start + window])].add(item_id)
    lengths = {len(phrase) for phrase in owners}
    rows = []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for length in lengths:
            for start in range(len(own) - length + 1):
                if holders := owners.get(tuple(own[start : start + length])):
                    hit.update(range(start, start + length))
                    found |= holders
        rows.append((doc_id, len(own), len(hit), sorted(map(str, found - {None}))))
    return rows


def shingle_set(text: str | None, size: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    starts = range(max(1, len(words) - size + 1)) if words else ()
    return frozenset(tuple(words[start : start + size]) for start in starts)


def find_jaccard_components(
    docs: list[tuple], size: int, threshold: float
) -> list[tuple]:
    """Per document: id, number of shingles, and the smallest id that links lead to."""
    sets = {doc_id: shingle_set(text, size) for doc_id, text in docs}
    label = {doc_id: doc_id for doc_id in sets}
    above, below = Fraction(str(threshold)).as_integer_ratio()
    for a, b in combinations(sorted(sets, key=lambda doc_id: len(sets[doc_id])), 2):
        if (
            not sets[a]
            or label[a] == label[b]
            or below * len(sets[a]) < above * len(sets[b])
        ):
            continue
        shared = len(sets[a] & sets[b])
        if below * shared >= above * (len(sets[a]) + len(sets[b]) - shared):
            least, other = sorted([label[a], label[b]])
            label = {
                doc_id: least if own == other else own for doc_id, own in label.items()
            }
    return [(doc_id, len(sets[doc_id]), label[doc_id]) for doc_id in sets]


def find_nearest_neighbours(
    queries: list[tuple], vectors: list[tuple], k: int
) -> list[tuple]:
    """Query id, rank, neighbour id and distance."""

    def usable(rows: list[tuple]) -> list[tuple]:
        whole = [
            row for row in rows if row[0] is not None and row[1] and None not in row[1]
        ]
        return [row for row in whole if any(row[1]) and all(map(math.isfinite, row[1]))]

    rows, candidates = [], usable(vectors)
    for query_id, query in usable(queries):
        distances = sorted(
            (math.dist(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id and len(vector) == len(query)
        )
        rows += [
            (query_id, rank, *found[::-1])
            for rank, found in enumerate(distances[:k], 1)
        ]
    return rows


def deduplicate_lines(
    docs: list[tuple], min_chars: int, min_documents: int, choose=max
) -> list[tuple]:
    """Per document: id, number of lines, number dropped, and the text that stays."""

    def key(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    keeper = {
        line: choose(ids)
        for line, ids in holders.items()
        if len(line) >= min_chars and len(ids) >= min_documents
    }
    rows = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [line for line in lines if keeper.get(key(line), doc_id) == doc_id]
        rows.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return rows


def deduplicate_substrings(docs: list[tuple], length: int) -> list[tuple]:
    """Per document: id, number of bytes, removed spans, and the bytes that stay."""
    texts = [(text or "").encode() for _, text in docs]
    seen = Counter(
        data[i : i + length] for data in texts for i in range(len(data) - length + 1)
    )
    rows = []
    for (doc_id, _), data in zip(docs, texts, strict=True):
        removed, reach = [], 0
        for start in range(len(data)):
            if seen[data[start : start + length]] > 1:
                reach = start + length
            removed.append(start < reach)
        runs = [
            list(run)
            for gone, run in groupby(range(len(data)), removed.__getitem__)
            if gone
        ]
        kept = bytes(byte for byte, gone in zip(data, removed, strict=True) if not gone)
        rows.append((doc_id, len(data), [(run[0], run[-1] + 1) for run in runs], kept))
    return rows


def passes_luhn(digits: str) -> bool:
    doubled = "".join(
        str(int(d) * (1 + place % 2)) for place, d in enumerate(reversed(digits))
    )
    return sum(map(int, doubled)) % 10 == 0


def find_pii(text: str | None) -> list[tuple]:
    """Kind, start and end of the four basic kinds, by regular expressions."""

    def digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(float, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 12 <= len(digits(m)) <= 19 and passes_luhn(digits(m)),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, valid) in kinds.items()
        for match in re.finditer(pattern, text or "")
        if valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
