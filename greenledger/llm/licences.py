"""Licences in documents, found by a generalised suffix automaton of licence texts.

The automaton holds every run of words of every template. Documents stream through it and get, for each word, the
longest run ending there that some template also has. Names count where they stand in full. Of longer texts, runs
of at least MIN_RUN words are chained in template order into spans, which may leave words out, change or add some.

Only words that occur in a template move the automaton, so a text is reduced to its stretches of such words, and
all stretches of a slice take their next step together.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from greenledger.llm.licence_texts import NAMES, TEXTS
from greenledger.llm.words import NOT_LETTERS, Words, text_slices

#: Words that a run of a longer text needs to be part of a span.
MIN_RUN = 5
#: Words of the document or of the template that a span may skip between two runs.
MAX_GAP = 30
#: Share of a text's words that a span must cover.
MIN_SHARE = 0.5

_MATCHES = "array<struct<template: string, label: string, start: long, words: long, share: double>>"


def find_licences(docs: DataFrame, names: dict[str, str] = NAMES, texts: dict[str, str] = TEXTS) -> DataFrame:
    """Find `names` (name to label) and `texts` (label to text) of licences in `docs` (doc_id, text).

    Words are runs of letters, digits and characters beyond ASCII; letters A-Z count as lower case, and everything
    else only separates words.

    Returns one row per input row: doc_id, n_words (0 for a null or empty text) and matches, in order of their start: template (the name in
    lower case, or the label of a text), label, start (its first word in the document, from 0), words (how many words of the
    document it spans) and share (of the template's words, 1 for a name). Names may overlap each other and texts; each place counts. A text
    counts where runs that follow each other cover at least half of it. Other columns are ignored.
    """
    automaton = Automaton(names, texts)
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _scanned(batches, automaton), f"doc_id long, n_words long, matches {_MATCHES}")


class Automaton:
    """The suffix automaton of all templates, as tables that take a state and a word to the next state."""

    def __init__(self, names: dict[str, str], texts: dict[str, str]) -> None:
        plain = [(" ".join(name.lower().replace("-", " ").split()), label) for name, label in names.items()]
        self.templates = [*plain, *((label, label) for label in texts)]
        self.n_names = len(plain)
        words = Words(pa.array([*(name for name, _ in plain), *texts.values()], type=pa.string()), lower=True, separators=NOT_LETTERS)
        self.vocabulary, tokens = np.unique(words.hashes, return_inverse=True)
        self.sizes = np.diff(words.bounds)
        templates = [tokens[s:e].tolist() for s, e in zip(words.bounds, words.bounds[1:])]
        steps, links, lengths = _suffix_automaton(templates)
        self.lengths = np.array(lengths)

        # A state without a step for a word goes on from its longest suffix that has one; `most` is how long a run is then.
        self.next = np.zeros((len(steps), len(self.vocabulary)), dtype=np.int32)
        self.most = np.zeros_like(self.next)
        shortest_first = sorted(range(len(steps)), key=lengths.__getitem__)
        for state in shortest_first:
            if state:
                shorter = links[state]
                self.next[state] = self.next[shorter]
                self.most[state] = np.minimum(self.most[shorter], lengths[shorter] + 1)
            for word, to in steps[state].items():
                self.next[state, word], self.most[state, word] = to, np.iinfo(np.int32).max

        # Names that end where a state does, and the places in longer texts.
        self.names, self.places = defaultdict(list), defaultdict(list)
        for number, template in enumerate(templates):
            state = 0
            for at, word in enumerate(template):
                state = steps[state][word]
                if number >= self.n_names:
                    over = state
                    while over and lengths[over] >= MIN_RUN:
                        self.places[over].append((number, at + 1))
                        over = links[over]
            if number < self.n_names:
                self.names[state].append(number)
        for state in shortest_first[1:]:
            self.names[state] = self.names[state] + self.names[links[state]]
        self.has_name = np.array([bool(self.names[s]) for s in range(len(steps))])

    def run(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """For each word, the state after it and how many words up to it some template has in a row."""
        at = np.minimum(np.searchsorted(self.vocabulary, words.hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == words.hashes
        begins = known.copy()
        begins[1:] &= ~known[:-1]
        begins[words.bounds[:-1][np.diff(words.bounds) > 0]] |= known[words.bounds[:-1][np.diff(words.bounds) > 0]]
        starts = np.flatnonzero(begins)
        stops = np.flatnonzero(~known | begins)
        ends = np.append(stops, len(known))[np.searchsorted(stops, starts, side="right")]
        order = np.argsort(starts - ends, kind="stable")  # the longest stretches first, so that those still open come first
        starts, sizes = starts[order], (ends - starts)[order]
        states, lengths = np.zeros((2, len(known)), dtype=np.int32)
        state, length = np.zeros((2, len(starts)), dtype=np.int32)
        for step in range(sizes.max(initial=0)):
            open_ = int(np.searchsorted(-sizes, -step, side="left"))
            state, length, here = state[:open_], length[:open_], starts[:open_] + step
            length = np.minimum(length + 1, self.most[state, at[here]])
            state = self.next[state, at[here]]
            states[here], lengths[here] = state, length
        return states, lengths


def _suffix_automaton(templates: list[list[int]]) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Steps, suffix links and longest runs of the smallest automaton that reads every run of words of every template."""
    steps, links, lengths = [{}], [-1], [0]

    def split(state: int, word: int) -> int:
        """The state after `word`, divided if it also stands for runs that are longer by more than this word."""
        old = steps[state][word]
        if lengths[old] == lengths[state] + 1:
            return old
        steps.append(dict(steps[old]))
        links.append(links[old])
        lengths.append(lengths[state] + 1)
        links[old] = new = len(steps) - 1
        while state >= 0 and steps[state].get(word) == old:
            steps[state][word] = new
            state = links[state]
        return new

    for template in templates:
        last = 0
        for word in template:
            if word in steps[last]:
                last = split(last, word)
                continue
            steps.append({})
            links.append(0)
            lengths.append(lengths[last] + 1)
            new, state = len(steps) - 1, last
            while state >= 0 and word not in steps[state]:
                steps[state][word] = new
                state = links[state]
            if state >= 0:
                links[new] = split(state, word)
            last = new
    return steps, links, lengths


def _scanned(batches: Iterator[pa.RecordBatch], automaton: Automaton) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in text_slices(batch["text"]):
            words = Words(texts, lower=True, separators=NOT_LETTERS)
            states, lengths = automaton.run(words)
            text_of = words.text_of_word()
            found = [[] for _ in range(len(texts))]
            for end in np.flatnonzero(automaton.has_name[states]).tolist():
                for name in automaton.names[states[end]]:
                    size = automaton.sizes[name]
                    if size <= lengths[end]:
                        found[text_of[end]].append((name, end + 1 - size - words.bounds[text_of[end]], size, 1.0))
            longest = lengths >= MIN_RUN  # runs that the next word does not make longer
            longest[:-1] &= lengths[1:] != lengths[:-1] + 1
            runs = defaultdict(list)
            for end in np.flatnonzero(longest).tolist():
                runs[text_of[end]].append((end + 1 - lengths[end] - words.bounds[text_of[end]], lengths[end], states[end]))
            for text, own in runs.items():
                found[text] += _spans(own, automaton)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(at, len(texts)), pa.array(np.diff(words.bounds)),
                 pa.array([[dict(zip(("template", "label", "start", "words", "share"), (*automaton.templates[t], int(s), int(n), float(share))))
                            for t, s, n, share in sorted(own, key=lambda m: (m[1], m[0]))] for own in found],
                          type=pa.list_(pa.struct([("template", pa.string()), ("label", pa.string()), ("start", pa.int64()),
                                                   ("words", pa.int64()), ("share", pa.float64())])))],
                names=["doc_id", "n_words", "matches"])


def _spans(runs: list[tuple[int, int, int]], automaton: Automaton) -> Iterator[tuple[int, int, int, float]]:
    """Chains of a document's runs (start, words, state) that follow each other in a longer text and cover enough of it."""
    chains: dict[int, list[int]] = {}  # template: start and end in the document, end in the template, words covered

    def closed(template: int) -> Iterator[tuple[int, int, int, float]]:
        start, end, _, covered = chains.pop(template)
        if covered >= MIN_SHARE * automaton.sizes[template]:
            yield template, start, end - start, covered / automaton.sizes[template]

    for start, size, state in runs:
        places = defaultdict(list)
        for template, end in automaton.places[state]:
            places[template].append(end)
        for template, ends in places.items():
            if template in chains:
                first, last, reached, covered = chains[template]
                # Two runs may share words, which count once.
                ahead = [e for e in ends if reached < e <= reached + size + MAX_GAP]
                if ahead and start <= last + MAX_GAP:
                    end = min(ahead)
                    chains[template] = [first, start + size, end, covered + min(size, end - reached, start + size - last)]
                    continue
                yield from closed(template)
            chains[template] = [start, start + size, min(ends), size]
    for template in [*chains]:
        yield from closed(template)
