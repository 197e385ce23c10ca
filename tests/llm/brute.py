"""Plain single-machine versions of the corpus operators, to compare with."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def digest(spans) -> str:
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()


def secrets(text: str | None):
    text, out = text or "", []
    out += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    out += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    out += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    kinds = ["assign", "access", "hex"]
    spans = [(kinds[k], a, b) for a, k, b in sorted(out)]
    return [sum(k == kind for k, _, _ in spans) for kind in kinds], digest(spans)


def has_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def personal(text: str | None):
    text, digits = text or "", lambda m: re.sub("[^0-9]", "", m[0])
    keep = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
            "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
            "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and has_luhn(digits(m))),
            "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    spans = [(kind, m.start(), m.end()) for kind, (pattern, test) in keep.items() for m in re.finditer(pattern, text) if test(m)]
    return [sum(k == kind for k, _, _ in spans) for kind in keep], digest(spans)


def copies(rows):
    """``doc_id -> (keep_id, size, digest)`` of rows ``(doc_id, text)``."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0d]", "", text or "")].append((-len(text or ""), doc_id))
    return {d: (min(g)[1], len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, d in g}


def shingles(text: str | None, n: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i: i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def near_copies(rows, n: int, percent: int):
    """``doc_id -> (set size, smallest doc_id that links reach)``, by comparing all that share a shingle."""
    sets, holders, parent = {d: shingles(t, n) for d, t in rows}, defaultdict(list), {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for d, s in sorted(sets.items()):
        near = {e for g in s for e in holders[g]}
        for e in near:
            both = len(s & sets[e])
            if 100 * both >= percent * (len(s) + len(sets[e]) - both):
                a, b = sorted((root(d), root(e)))
                parent[b] = a
        for g in s:
            holders[g].append(d)
    return {d: (len(s), root(d)) for d, s in sets.items()}


def repeated_words(rows, least: int = 50):
    """``doc_id -> set of word positions`` inside a run of ``least`` words that another document has too."""
    words = {d: re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for d, t in rows}
    holders = defaultdict(set)
    for d, w in words.items():
        for i in range(len(w) - least + 1):
            holders[hash(tuple(w[i: i + least]))].add(d)
    out = {}
    for d, w in words.items():
        covered = set()
        for i in range(len(w) - least + 1):
            if len(holders[hash(tuple(w[i: i + least]))]) > 1:
                covered.update(range(i, i + least))
        if covered:
            out[d] = covered
    return out
