"""Licence scan: find licence phrases and templates in whole texts.

All phrases and templates form one generalised suffix automaton over words.
A text is streamed through it word by word, which gives at every word the
longest run ending there that occurs in some template.  Phrases are read off
these matches directly; long matches are chained, in template order, into the
span that a template covers.  A template counts if most of it is covered,
with all the words that tell it from its relatives; where several do, the one
that covers most of the text wins.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from vaultline.llm.license_texts import PHRASES, TEMPLATES
from vaultline.llm.tables import utf8

#: A-Z become a-z; ASCII letters, digits and all bytes of other characters stay; the rest separates words.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORDS).split()


def _marked(text: str) -> list[int]:
    """Places of the words in braces."""
    places, at = [], 0
    for k, piece in enumerate(re.split("[{}]", text)):
        n = len(words_of(piece.encode()))
        places += range(at, at + n) if k % 2 else ()
        at += n
    return places


@dataclass
class _State:
    length: int = 0
    link: int = -1
    steps: dict[int, int] = field(default_factory=dict)
    ends: dict[int, int] = field(default_factory=dict)  # template -> words up to its first match
    phrases: list[int] = field(default_factory=list)


class LicenseAutomaton:
    """Suffix automaton of all phrases and templates.

    ``phrases`` maps phrases to labels; ``templates`` are pairs of a label and
    a text, in which braces mark the words that must be there.
    """

    def __init__(self, phrases: dict[str, str], templates: list[tuple[str, str]], min_match: int = 3, max_gap: int = 12, min_cover: float = 0.8):
        self.min_match, self.max_gap, self.min_cover = min_match, max_gap, min_cover
        self.vocabulary: dict[bytes, int] = {}
        code = lambda text: [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text.encode())]
        self.phrases = [(label, code(text)) for text, label in phrases.items()]
        self.templates = [(label, code(text)) for label, text in templates]
        self.required = [_marked(text) for _, text in templates]
        self.states = [_State()]
        for _, words in self.phrases + self.templates:
            last = 0
            for word in words:
                last = self._extend(last, word)
        by_length = sorted(range(1, len(self.states)), key=lambda s: self.states[s].length)
        for k, (_, words) in enumerate(self.templates):
            at = 0
            for n, word in enumerate(words, 1):
                at = self.states[at].steps[word]
                self.states[at].ends.setdefault(k, n)
        for s in reversed(by_length):
            link = self.states[self.states[s].link]
            for k, n in self.states[s].ends.items():
                link.ends[k] = min(n, link.ends.get(k, n))
        for k, (_, words) in enumerate(self.phrases):
            at = 0
            for word in words:
                at = self.states[at].steps[word]
            self.states[at].phrases.append(k)
        for s in by_length:
            self.states[s].phrases += self.states[self.states[s].link].phrases
        self.shortest = min([self.min_match, *(len(w) for _, w in self.phrases)])

    def _extend(self, last: int, word: int) -> int:
        states = self.states
        known = states[last].steps.get(word)
        if known is not None and states[known].length == states[last].length + 1:
            return known
        if known is not None:
            return self._split(last, known, word)
        states.append(_State(states[last].length + 1))
        new, at = len(states) - 1, last
        while at >= 0 and word not in states[at].steps:
            states[at].steps[word] = new
            at = states[at].link
        if at < 0:
            states[new].link = 0
        else:
            known = states[at].steps[word]
            states[new].link = known if states[known].length == states[at].length + 1 else self._split(at, known, word)
        return new

    def _split(self, at: int, known: int, word: int) -> int:
        """Give the shorter strings of a state one of their own."""
        states = self.states
        states.append(_State(states[at].length + 1, states[known].link, dict(states[known].steps)))
        copy = len(states) - 1
        states[known].link = copy
        while at >= 0 and states[at].steps.get(word) == known:
            states[at].steps[word] = copy
            at = states[at].link
        return copy

    def _stream(self, codes: list[int], first: int, found: list, matches: list) -> None:
        """Follow a run of known words: phrases go to ``found``, matches that end to ``matches``."""
        states, at, length = self.states, 0, 0
        for n, word in enumerate(codes, first):
            before, had = at, length
            while at and word not in states[at].steps:
                at = states[at].link
                length = states[at].length
            if word in states[at].steps:
                at, length = states[at].steps[word], length + 1
            if length <= had and had >= self.min_match:
                matches.append((n - had, n, before))
            for k in states[at].phrases:
                size = len(self.phrases[k][1])
                if length >= size:
                    found.append((n + 1 - size, k))
        if length >= self.min_match:
            matches.append((first + len(codes) - length, first + len(codes), at))

    def _chain(self, matches: list) -> list[tuple[str, int, int, float, int]]:
        """Spans (label, first word, end, share of the template, words covered) from matches in order."""
        open_spans: dict[int, list] = {}
        spans = []

        def close(k: int) -> None:
            start, end, _, covered, parts = open_spans.pop(k)
            if all(any(a <= place < b for a, b in parts) for place in self.required[k]):
                spans.append((self.templates[k][0], start, end, min(1.0, covered / len(self.templates[k][1])), covered))

        for start, end, state in matches:
            for k, until in self.states[state].ends.items():
                begins = until - (end - start)
                if k in open_spans:
                    _, last, reached, _, _ = open_spans[k]
                    if start - last > self.max_gap or until <= reached:
                        close(k)
                if k in open_spans:
                    span = open_spans[k]
                    fresh = min(end - max(start, span[1]), until - max(begins, span[2]))
                    span[1], span[2], span[3] = end, until, span[3] + max(0, fresh)
                    span[4].append((begins, until))
                else:
                    open_spans[k] = [start, end, until, end - start, [(begins, until)]]
        for k in list(open_spans):
            close(k)
        return spans

    def _winners(self, spans: list) -> list:
        """Sufficiently covered spans, without those that overlap one that covers more words."""
        chosen = []
        for span in sorted((s for s in spans if s[3] >= self.min_cover), key=lambda s: (-s[4], s[1], s[0])):
            if all(span[2] <= other[1] or span[1] >= other[2] for other in chosen):
                chosen.append(span)
        return sorted(chosen, key=lambda s: s[1])

    def scan(self, text: bytes | None) -> dict:
        """What one text holds; positions count words from 0."""
        words = words_of(text)
        codes = np.fromiter(map(self.vocabulary.get, words, [0] * len(words)), dtype=np.int32, count=len(words))
        known = np.concatenate([[False], codes > 0, [False]])
        edges = np.flatnonzero(known[1:] != known[:-1])
        found, matches = [], []
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if b - a >= self.shortest:
                self._stream(codes[a:b].tolist(), a, found, matches)
        spans = self._chain(matches)
        covered = self._winners(spans)
        base = sorted({self.phrases[k][0] for _, k in found})
        return {
            "n_words": len(words), "n_base": len(found),
            "first_word": min(found)[0] if found else None, "last_word": max(found)[0] if found else None,
            "base_labels": base, "labels": sorted({*base, *(s[0] for s in covered)}),
            "spans": [dict(zip(("label", "first_word", "end_word", "cover"), s[:4], strict=True)) for s in covered],
            "score": 1.0 if found else max([s[3] for s in spans], default=0.0),
        }


FOUND = (
    "struct<n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,base_labels:array<string>,labels:array<string>,"
    "spans:array<struct<label:string,first_word:bigint,end_word:bigint,cover:double>>,score:double>"
)


@cache
def _automaton(phrases: tuple[tuple[str, str], ...], templates: tuple[tuple[str, str], ...]) -> LicenseAutomaton:
    return LicenseAutomaton(dict(phrases), list(templates))


def default_automaton() -> LicenseAutomaton:
    """The automaton of the phrases and templates that the library knows."""
    return _automaton(tuple(PHRASES.items()), tuple(TEMPLATES))


def scan_licenses(text: str | Column, phrases: dict[str, str] | None = None, templates: list[tuple[str, str]] | None = None) -> Column:
    """Licence phrases and covered templates of a whole text.

    ``phrases`` and ``templates`` replace the known ones (see
    :class:`LicenseAutomaton`).  Returns a struct: n_words; n_base places of
    phrases with the first words of the first and the last of them (NULL
    without any); base_labels from phrases and labels from phrases and
    templates, sorted; spans of templates covered by at least 80 %; score, 1
    with a phrase, else the best cover of any template.  NULL is an empty text.
    """
    known = tuple((PHRASES if phrases is None else phrases).items()), tuple(TEMPLATES if templates is None else templates)

    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        automaton = _automaton(*known)
        span = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("cover", pa.float64())])
        whole = pa.struct([(c, pa.int64()) for c in ("n_words", "n_base", "first_word", "last_word")] + [("base_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("spans", pa.list_(span)), ("score", pa.float64())])
        return pa.array([automaton.scan(t) for t in utf8(texts)], whole)

    return scan(text)
