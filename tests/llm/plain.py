"""Plain single-process versions of the document operators, to compare results with."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

BLANKS = " \t\n\x0b\f\r"


def fold(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def blank_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def near_copies(docs: list[tuple[int, str | None]]) -> set[tuple]:
    sets = []
    for doc_id, text in docs:
        w = blank_words(fold(text or ""))
        sets.append((doc_id, {tuple(w[i : i + 2]) for i in range(max(1, len(w) - 1))} if w else set()))
    group = {d: d for d, _ in sets}

    def root(d: int) -> int:
        while group[d] != d:
            d = group[d]
        return d

    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and 5 * min(len(x), len(y)) >= 4 * max(len(x), len(y)) and 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {(d, len(s), root(d), root(d) == d) for d, s in sets}


def contamination(docs: list[tuple[int, str | None]], items: list[tuple[int, str | None]]) -> set[tuple]:
    def words(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text or ""))

    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[i : i + 13])].add(item)
    sizes = {len(k) for k in windows}
    out = set()
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if own := windows.get(tuple(w[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= own
        ids = sha(",".join(sorted(map(str, found))))
        out.add((doc_id, len(w), len(hit), len(found), ids, bool(hit) and 20 * len(hit) >= len(w)))
    return out


def statistics(docs: list[tuple[int, str | None]]) -> set[tuple]:
    out = set()
    for doc_id, text in docs:
        w = blank_words(text)
        lines = [x for x in (text or "").split("\n") if x.strip(BLANKS)]
        windows = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
        counts, covered = Counter(windows), set()
        for i, x in enumerate(windows):
            if counts[x] > 1:
                covered.update(range(i, i + 8))
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        n = len(w)
        failed = n < 20 or 100 * len(covered) > 30 * n
        out.add((doc_id, n, sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(covered), failed))
    return out


def shared_lines(docs: list[tuple[int, str | None]]) -> set[tuple]:
    def key(line: str) -> str:
        return fold(line.strip(BLANKS))

    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = set()
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or doc_id == max(holders[key(x)])]
        out.add((doc_id, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    return out


def repeated_passages(docs: list[tuple[int, str | None]]) -> set[tuple]:
    first: dict[tuple, int] = {}
    for doc_id, text in docs:
        w = blank_words(text)
        for i in range(len(w) - 12):
            k = tuple(w[i : i + 13])
            first[k] = min(doc_id, first.get(k, doc_id))
    out = set()
    for doc_id, text in docs:
        w, gone = blank_words(text), set()
        for i in range(len(w) - 12):
            if first[tuple(w[i : i + 13])] < doc_id:
                gone.update(range(i, i + 13))
        out.add((doc_id, len(w), len(gone), sha(" ".join(x for i, x in enumerate(w) if i not in gone))))
    return out
