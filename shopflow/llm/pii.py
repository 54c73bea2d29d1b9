"""Personal data in texts: fixed patterns, and a conditional random field for what they miss.

Patterns find e-mail addresses, IP addresses, card and phone numbers of the
usual forms. A linear-chain conditional random field over word shapes adds
others, such as phone numbers without a country code. It is trained from a small
table of labelled sentences and decoded by the Viterbi algorithm for all texts
of a batch at once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shopflow.session import ship_code

KINDS = ("email", "ip", "card", "phone")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile("[^0-9]+")

# Labelled sentences with made-up data: # is any digit, and <kind ...> marks personal data.
EXAMPLES = (
    "call <phone (###) ###-####> after noon", "phone <phone ###-###-####> or write", "tel. <phone 0## #######>",
    "mobile <phone 0### ### ###> only", "fax <phone (0##) #### ####>", "ring <phone ### ### ####> now",
    "reach me at <phone 00## ### #######> today", "numbers <phone (###) ###-####> and <phone ###-###-####>",
    "write to <email anna.b@post.example.org> today", "mail <email jo##@example.com> or call <phone ###-###-####>",
    "from <email müller@beispiel.example>", "contact <email info@firma-##.example.net>",
    "host <ip ##.###.##.###> is down", "server <ip ###.#.#.##> answered", "ping <ip ##.##.###.#:####> again",
    "paid by card <card #### #### #### ####> in May", "card <card ################> expired", "<card #### ###### #####>",
    "in #### there were ## of them", "on ##.##.#### we met", "at ##:## on ####-##-##", "version #.# of #.#.#", "#.#%",
    "price ##.## or ###.##", "order no. ######## shipped", "item #,###,### of ##", "pages ###-###", "§ ## (#)",
    "a#b#c##d###e##", "password=##a#b####c#d##e", "token = \"#a##b######c#d#\"", "AKIA#A##B#C###D#E##", "x@y", "@anna",
    "room ###", "## ## ## ##", "# # # #", "1. first 2. second", "id ######-##", "##th of ####", "ISBN ###-#-###-#####-#",
)
_TAGS = ("O", *(f"{part}-{kind}" for kind in KINDS for part in "BI"))
_MARKED = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")  # only such words can be personal data
_RUNS = re.compile(r"[0-9]+|[^\W\d_]+")
_EDGES = ".,;:!?\"'<>[]{}"


def _pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of the fixed patterns, leftmost and without overlap within a kind."""
    spans, at, taken = [], text.find("@"), 0
    while at >= 0:
        start = at
        while start > taken and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            taken = domain.end()
            spans.append((start, taken, 0))
        at = text.find("@", max(at + 1, taken))
    spans += [(*m.span(), 1) for m in _IP.finditer(text) if all(_small(part) for part in m[0].split("."))]
    spans += [(*m.span(), 2) for m in _CARD.finditer(text) if _is_card(m[0])]
    spans += [(*m.span(), 3) for m in _PHONE.finditer(text) if 10 <= len(_NO_DIGIT.sub("", m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[0], s[2]))


def _small(part: str) -> bool:
    digits = part.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def _is_card(text: str) -> bool:
    digits = _NO_DIGIT.sub("", text)
    if not 14 <= len(digits) <= 19:
        return False
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


@lru_cache(100_000)
def _shape(word: str) -> tuple[str, ...]:
    """Features of a word: its shape with the lengths of its digit runs, and coarser ones."""
    core = word.strip(_EDGES)
    shape = _RUNS.sub(lambda m: f"{min(len(m[0]), 20)}" if m[0][0].isdecimal() else "a", core)
    digits = sum(c.isdecimal() for c in word)
    return ("any", f"shape {shape}", f"digits {min(digits, 20)}", f"letters {any(c.isalpha() for c in core)}",
            f"at {'@' in core[1:-1] and '.' in core.rpartition('@')[2]}", f"dots {min(core.count('.'), 5)}",
            f"first {core[:1] if core[:1] in '(+0@' else ''}", f"dashes {min(core.count('-'), 4)}")


def _training_runs(examples: Iterable[str], copies: int = 3, seed: int = 3) -> list[tuple[list[str], list[int]]]:
    """Runs of marked words and their tags; each sentence is used ``copies`` times with other digits."""
    random, runs = np.random.default_rng(seed), []
    for example in list(examples) * copies:
        words: list[str] = []
        tags: list[int] = []
        for part in re.split(r"(<\w+ [^>]*>)", re.sub("#", lambda _: str(random.integers(10)), example)):
            kind, _, inside = part[1:-1].partition(" ") if part.startswith("<") else ("", "", part)
            for i, word in enumerate(inside.split()):
                words.append(word)
                tags.append(_TAGS.index(f"{'I' if i else 'B'}-{kind}") if kind else 0)
        run: list[tuple[str, int]] = []
        for word, tag in [*zip(words, tags), ("", 0)]:
            if _MARKED.fullmatch(word):
                run.append((word, tag))
            elif run:
                runs.append(([w for w, _ in run], [t for _, t in run]))
                run = []
    return runs


class SpanTagger:
    """A trained field: weights of features per tag, and of neighbouring tags."""

    def __init__(self, examples: Iterable[str] = EXAMPLES, steps: int = 80, rate: float = 0.3, penalty: float = 1e-3):
        runs = _training_runs(examples)
        names = sorted({f for words, _ in runs for word in words for f in _shape(word)})
        self.index, n = {name: i for i, name in enumerate(names)}, len(_TAGS)
        self.emit, self.move = np.zeros((len(names) + 1, n)), np.zeros((n + 1, n))  # last rows: unknown feature, start of a run
        follows = np.array([[b[0] != "I" or a[1:] == b[1:] and a != "O" for b in _TAGS] for a in (*_TAGS, "O")])
        self.barred = np.where(follows, 0.0, -1e4)
        squares = [np.full_like(self.emit, 1e-8), np.full_like(self.move, 1e-8)]
        for _ in range(steps):
            slopes = [penalty * self.emit, penalty * self.move]
            for words, tags in runs:
                self._add_slope(words, tags, slopes)
            for weights, slope, square in zip((self.emit, self.move), slopes, squares):
                square += slope ** 2
                weights -= rate * slope / np.sqrt(square)

    def _features(self, word: str) -> list[int]:
        return [self.index.get(f, -1) for f in _shape(word)]

    def _add_slope(self, words: list[str], tags: list[int], slopes: list[np.ndarray]) -> None:
        """Expected minus observed features of one run, by the forward-backward sums."""
        features = [self._features(word) for word in words]
        scores = np.array([self.emit[f].sum(axis=0) for f in features])
        move = self.move + self.barred
        ahead = [scores[0] + move[-1]]
        for score in scores[1:]:
            ahead.append(score + np.logaddexp.reduce(ahead[-1][:, None] + move[:-1], axis=0))
        back = np.zeros(len(_TAGS))
        total = np.logaddexp.reduce(ahead[-1])
        for t in range(len(words) - 1, -1, -1):
            chance = np.exp(ahead[t] + back - total)
            chance[tags[t]] -= 1
            for f in features[t]:
                slopes[0][f] += chance
            if t:
                pair = np.exp(ahead[t - 1][:, None] + move[:-1] + scores[t] + back - total)
                pair[tags[t - 1], tags[t]] -= 1
                slopes[1][:-1] += pair
                back = np.logaddexp.reduce(move[:-1] + scores[t] + back, axis=1)
            else:
                slopes[1][-1] += chance

    def decode(self, runs: list[list[str]]) -> list[np.ndarray]:
        """The best tags of each run; all runs advance together, the longest first."""
        order = sorted(range(len(runs)), key=lambda i: -len(runs[i]))
        known: dict[str, np.ndarray] = {}
        for run in runs:
            for word in run:
                if word not in known:
                    known[word] = self.emit[self._features(word)].sum(axis=0)
        move, lengths = self.move + self.barred, np.array([len(runs[i]) for i in order])
        best, came = np.zeros((len(runs), len(_TAGS))), []
        for t in range(int(lengths.max(initial=0))):
            live = int((lengths > t).sum())
            score = np.array([known[runs[i][t]] for i in order[:live]])
            if t:
                paths = best[:live, :, None] + move[:-1]
                came.append(paths.argmax(axis=1).astype(np.int8))
                best[:live] = paths.max(axis=1) + score
            else:
                best[:live] = move[-1] + score
        tags: list[np.ndarray] = [np.empty(0, int)] * len(runs)
        for row, i in enumerate(order):
            path = np.empty(len(runs[i]), int)
            if len(path):
                path[-1] = best[row].argmax()
                for t in range(len(path) - 1, 0, -1):
                    path[t - 1] = came[t - 1][row, path[t]]
            tags[i] = path
        return tags


def _plausible(text: str, kind: int) -> bool:
    """What a tagged span must have to be personal data of its kind."""
    digits = len(_NO_DIGIT.sub("", text))
    return (bool(re.fullmatch(r"[^\s@]+@[^\s@]+\.[^\s@.]+", text)) if kind == 0
            else bool(_IP.match(text)) and all(_small(p) for p in _IP.match(text)[0].split(".")) if kind == 1
            else _is_card(text) if kind == 2 else 9 <= digits <= 15 and not re.search(r"[^0-9 ()./+-]", text))


def find_spans(texts: list[str], tagger: SpanTagger) -> list[tuple[list, list]]:
    """For each text its pattern spans, and all spans with those of ``tagger`` that touch none of them."""
    bases, runs, places = [_pattern_spans(text) for text in texts], [], []
    for i, text in enumerate(texts):
        end = -2
        for word in _MARKED.finditer(text):
            if word.start() != end + 1:
                runs.append([])
                places.append((i, []))
            runs[-1].append(word[0])
            places[-1][1].append(word.span())
            end = word.end()
    added: list[list] = [[] for _ in texts]
    for (i, spans), tags in zip(places, tagger.decode(runs)):
        for at in np.flatnonzero(tags % 2 == 1):
            last = at
            while last + 1 < len(tags) and tags[last + 1] == tags[at] + 1:
                last += 1
            start, end, kind = spans[at][0], spans[last][1], (tags[at] - 1) // 2
            while start < end and texts[i][start] in _EDGES:
                start += 1
            while start < end and texts[i][end - 1] in _EDGES:
                end -= 1
            if _plausible(texts[i][start:end], kind):
                added[i].append((start, end, int(kind)))
    out = []
    for base, more in zip(bases, added):
        free, at, reach = [], 0, 0
        for span in more:  # both lists are in order of their starts
            while at < len(base) and base[at][0] < span[1]:
                reach = max(reach, base[at][1])
                at += 1
            if reach <= span[0]:
                free.append(span)
        out.append((base, sorted(base + free, key=lambda s: (s[0], s[2])) if free else base))
    return out


_SPANS = "array<struct<start: int, end: int, kind: string>>"


def _by_slices(run: Callable[[pa.Array], pa.Array], rows: int = 500) -> Callable[[pa.Array], pa.Array]:
    """``run`` on a few texts at a time, so that the texts of a batch are not all held as Python objects at once."""
    def whole(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([run(texts.slice(start, rows)) for start in range(0, max(len(texts), 1), rows)])

    return whole


def personal_data(spark, examples: Iterable[str] = EXAMPLES):
    """A function of a text column that gives ``base`` and ``spans``, arrays of ``start``, ``end``, ``kind``.

    ``base`` holds what the fixed patterns find, ``spans`` these and what the
    field trained from ``examples`` adds; in code points, end exclusive, by
    start. Null and empty texts have none.
    """
    ship_code(spark)
    tagger = SpanTagger(examples)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
    rows = lambda spans: [{"start": s, "end": e, "kind": KINDS[k]} for s, e, k in spans]

    def run(texts: pa.Array) -> pa.Array:
        found = find_spans([text or "" for text in texts.to_pylist()], tagger)
        return pa.StructArray.from_arrays([pa.array([rows(base) for base, _ in found], kind),
                                           pa.array([rows(spans) for _, spans in found], kind)], ["base", "spans"])

    return F.arrow_udf(_by_slices(run), f"base {_SPANS}, spans {_SPANS}")


def redacted(spark, examples: Iterable[str] = EXAMPLES):
    """A function of a text column that replaces each span by its kind in brackets; null stays null."""
    ship_code(spark)
    tagger = SpanTagger(examples)

    def run(texts: pa.Array) -> pa.Array:
        given, out = texts.to_pylist(), []
        for text, (_, spans) in zip(given, find_spans([text or "" for text in given], tagger)):
            parts, at = [], 0
            for start, end, kind in spans:
                if start >= at:
                    parts += [text[at:start], f"[{KINDS[kind].upper()}]"]
                at = max(at, end)
            out.append(text if not spans else "".join([*parts, text[at:]]))
        return pa.array(out, pa.string())

    return F.arrow_udf(_by_slices(run), "string")


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s["end"])), ",")
