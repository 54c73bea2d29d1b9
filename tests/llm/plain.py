"""Plain Python versions of the operators, slow and simple, to compare results with."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections import defaultdict

import xxhash

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def lower(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def license_places(text: str | None) -> tuple:
    words = WORD.findall(lower(text))
    places = [(i, label) for phrase, label in PHRASES.items() for n in [len(phrase.split())]
              for i in range(len(words) - n + 1) if words[i:i + n] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def simhash(text: str | None, size: int = 4) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict[int, int], bits: int = 4) -> dict[int, int]:
    """Smallest id reachable by links of at most ``bits`` differing bits."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= bits:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in ids}


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def personal_data(text: str | None) -> list[tuple[int, int, str]]:
    text, digits = text or "", lambda s: re.sub("[^0-9]", "", s)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and _luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    }
    order = list(kinds)
    found = [(m.start(), m.end(), kind) for kind, (pattern, good) in kinds.items()
             for m in re.finditer(pattern, text) if good(m[0])]
    return sorted(found, key=lambda s: (s[0], order.index(s[2])))


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def copies(rows):
    """(doc_id, keep_id, group_size, kept) of each row by comparing whole texts."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    keep = {text: min((i for i in ids if i is not None), default=None) for text, ids in groups.items()}
    return [(i, keep[text], len(ids), i == keep[text]) for text, ids in groups.items() for i in ids]


def one_letter_apart(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def spelling_variants(counts):
    """word: (form, root, n, n_near, form_n) by comparing every word with every other."""
    near = {w: [v for v in counts if one_letter_apart(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v is not None and counts[v] >= 2 * counts[w] else None for w, v in best.items()}

    def root(word):
        return word if form[word] is None else root(form[word])

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def aligned(a, b):
    """Groups and links of two lists of (id, bytes) that cover the same text, by comparing all pairs of tokens."""
    spans = []
    for tokens in (a, b):
        ends = list(itertools.accumulate(len(token) for _, token in tokens))
        spans.append([(i, end - len(token), end) for (i, token), end in zip(tokens, ends)])
    cuts = sorted({end for *_, end in spans[0]} & {end for *_, end in spans[1]})
    groups = [tuple([i for i, _, end in side if start < end <= cut] for side in spans)
              for start, cut in zip([0, *cuts], cuts)]
    links = [(i, j) for i, start, end in spans[0] for j, begin, stop in spans[1] if start < stop and begin < end]
    return groups, links
