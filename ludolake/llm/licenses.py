"""Licence scans: where whole texts follow licence wording, word for word.

All templates and phrases go into one suffix automaton over words.  A text's
words then run through it once, which gives at every place the longest run of
words that also stands somewhere in a template (the matching statistics).  Long
runs that follow one another in the same template are chained into a span, so a
few changed words do not break a licence text apart.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludolake.llm.license_texts import PHRASES, TELLING, TEMPLATES
from ludolake.llm.tables import map_batches

_WORD_BYTES = {*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)}
#: Lower-cases A-Z and blanks every ASCII character but letters and digits.
_TO_WORDS = bytes(b if b in _WORD_BYTES else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))


def split_words(text: str) -> list[bytes]:
    """Lower-case runs of ASCII letters, digits and all characters beyond ASCII."""
    return text.encode().translate(_TO_WORDS).split()


@dataclass
class State:
    length: int
    link: int = -1
    next: dict[int, int] = field(default_factory=dict)
    #: (template, place of its last word) wherever the state's runs end; short runs say little and keep none.
    ends: set[tuple[int, int]] = field(default_factory=set)
    #: Lengths of the phrases and whole templates that end with the state's runs, with a phrase's label or a template's number.
    whole: tuple[tuple[int, str | int], ...] = ()


class WordAutomaton:
    """Suffix automaton of several word sequences."""

    def __init__(self, phrases: Mapping[str, str], templates: Mapping[str, str], shortest: int):
        self.ids: dict[bytes, int] = {}
        self.states = [State(0)]
        self.labels = list(templates)
        self.lengths, spelled = [], []
        for number, text in enumerate(templates.values()):
            words = [self.ids.setdefault(w, len(self.ids) + 1) for w in split_words(text)]
            self.lengths.append(len(words))
            self._add(words, number)
            spelled.append((number, words))
        for text, label in phrases.items():
            words = [self.ids.setdefault(w, len(self.ids) + 1) for w in split_words(text)]
            self._add(words, None)
            spelled.append((label, words))
        order = sorted(range(1, len(self.states)), key=lambda s: self.states[s].length)
        for s in reversed(order):
            if (link := self.states[s].link) > 0:
                self.states[link].ends |= self.states[s].ends
        for s in order:
            if self.states[s].length < min(shortest, *self.lengths):
                self.states[s].ends = set()
        at = {}
        for label, words in spelled:
            s = 0
            for w in words:
                s = self.states[s].next[w]
            at.setdefault(s, []).append((len(words), label))
        for s in order:
            self.states[s].whole = (*at.get(s, ()), *self.states[self.states[s].link].whole)

    def _add(self, words: list[int], template: int | None) -> None:
        last = 0
        for place, word in enumerate(words):
            last = self._extend(last, word)
            if template is not None:
                self.states[last].ends.add((template, place))

    def _extend(self, last: int, word: int) -> int:
        """The state of the current sequence with one more word."""
        states = self.states
        known = states[last].next.get(word)
        if known is not None and states[known].length == states[last].length + 1:
            return known
        new = None
        if known is None:
            states.append(State(states[last].length + 1))
            new, p = len(states) - 1, last
            while p >= 0 and word not in states[p].next:
                states[p].next[word] = new
                p = states[p].link
            if p < 0:
                states[new].link = 0
                return new
            known = states[p].next[word]
            if states[known].length == states[p].length + 1:
                states[new].link = known
                return new
        else:
            p = last
        copy = len(states)
        states.append(State(states[p].length + 1, states[known].link, dict(states[known].next)))
        while p >= 0 and states[p].next.get(word) == known:
            states[p].next[word] = copy
            p = states[p].link
        states[known].link = copy
        if new is None:
            return copy
        states[new].link = copy
        return new


@dataclass
class Chain:
    start: int
    end: int
    template_end: int
    covered: int


class LicenseScanner:
    """Finds phrases and template spans in one text after the other.

    A span covers at least ``least_cover`` of its template and holds the template's ``telling`` words, if it has some.
    """

    def __init__(self, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES,
                 telling: Mapping[str, str] = TELLING, shortest: int = 4, widest_gap: int = 8, least_cover: float = 0.75):
        self.telling = {label: b" %b " % b" ".join(split_words(text)) for label, text in telling.items()}
        self.automaton = WordAutomaton(phrases, templates, shortest)
        self.least_run = min((len(split_words(text)) for text in (*phrases, *templates.values())), default=1)
        self.shortest, self.widest_gap, self.least_cover = shortest, widest_gap, least_cover

    def scan(self, text: str) -> tuple[int, list[tuple[int, str]], list[tuple[int, int, str, float]]]:
        """Number of words; phrases as (start, label); spans as (start, end, label, covered share of the template)."""
        words = split_words(text)
        known = np.fromiter(map(self.automaton.ids.get, words, (0,) * len(words)), np.int32, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate(([0], known != 0, [0]))))
        phrases, matches = [], []
        for first, last in edges.reshape(-1, 2).tolist():
            if last - first >= self.least_run:  # no match spans a word that no template has
                self._run(known[first:last].tolist(), first, phrases, matches)
        spans = [s for s in self._chain(matches) if self.telling.get(s[2], b"") in b" %b " % b" ".join(words[s[0]:s[1]])] if matches else []
        return len(words), phrases, spans

    def _run(self, words: list[int], first: int, phrases: list, matches: list) -> None:
        states, s, length, enough = self.automaton.states, 0, 0, min(self.shortest, *self.automaton.lengths)
        for place, word in enumerate(words, first):
            if word not in states[s].next:
                if length >= enough:
                    matches.append((place, length, states[s].ends))
                while s and word not in states[s].next:
                    s = states[s].link
                    length = states[s].length
            s, length = states[s].next[word], length + 1
            for n, found in states[s].whole:
                if n > length:
                    continue
                if isinstance(found, str):
                    phrases.append((place - n + 1, found))
                else:  # the text may go on like a longer template
                    matches.append((place + 1, n, {(found, n - 1)}))
        if length >= enough:
            matches.append((first + len(words), length, states[s].ends))

    def _chain(self, matches: list[tuple[int, int, set[tuple[int, int]]]]) -> list[tuple[int, int, str, float]]:
        """Chain the matches (end, length, places in templates) of each template that keep its order and lie close together."""
        lengths, found, open_chains = self.automaton.lengths, [], {}

        def close(template: int, chain: Chain) -> None:
            cover = chain.covered / lengths[template]
            if cover >= self.least_cover:
                found.append((chain.start, chain.end, self.automaton.labels[template], min(1.0, cover)))

        for end, length, ends in matches:
            for template, place in sorted(ends):
                if length < min(self.shortest, lengths[template]):
                    continue
                chain = open_chains.get(template)
                if chain and place > chain.template_end and end - length <= chain.end + self.widest_gap:
                    # Words that two matches share count once, in the text and in the template.
                    chain.covered += min(length, end - chain.end, place - chain.template_end)
                    chain.end, chain.template_end = end, place
                elif not chain or end - length > chain.end or length > chain.covered:
                    if chain:
                        close(template, chain)
                    open_chains[template] = Chain(end - length, end, place, length)
        for template, chain in open_chains.items():
            close(template, chain)
        return sorted(set(found))


def scan_licenses(df: DataFrame, key: str, text: str, phrases: Mapping[str, str] = PHRASES,
                  templates: Mapping[str, str] = TEMPLATES, telling: Mapping[str, str] = TELLING) -> DataFrame:
    """Per row: the key, ``n_words``, ``phrases`` (start, label) and ``spans`` (start, end, label, cover), in words from 0.

    A null or empty text has no words and empty lists; repeated rows each give a row.
    """
    made: list[LicenseScanner] = []

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not made:
            made.append(LicenseScanner(phrases, templates, telling))
        rows = [made[0].scan(t.as_py() or "") for t in batch.column(1)]
        marks = pa.array([[{"start": s, "label": x} for s, x in row[1]] for row in rows],
                         pa.list_(pa.struct([("start", pa.int64()), ("label", pa.string())])))
        spans = pa.array([[{"start": s, "end": e, "label": x, "cover": c} for s, e, x, c in row[2]] for row in rows],
                         pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("cover", pa.float64())])))
        return pa.record_batch([batch.column(0), pa.array([row[0] for row in rows], pa.int64()), marks, spans],
                               ["record", "n_words", "phrases", "spans"])

    kind = df.schema[key].dataType.simpleString()
    return map_batches(df.select(F.col(key).alias("record"), F.col(text).alias("text")), scan,
                       f"record {kind}, n_words long, phrases array<struct<start: long, label: string>>, "
                       "spans array<struct<start: long, end: long, label: string, cover: double>>").withColumnRenamed("record", key)
