"""Find licence texts and notices in documents, with coverage and the place of each.

Word triples of the templates are winnowed into an inverted index.  Documents
are looked up with all of their triples, so any stretch of ``TRIPLE + WINNOW - 1``
common words is found.  Each candidate place is then aligned with its template,
word by word, within a band around the place.

Notices such as "Released under the MIT License" are templates like the long
texts.  Words that tell nothing about the licence are left out on both sides, and
words that say the same count as one, so a template stands for many wordings.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.license_texts import ENDINGS, HEADERS, IGNORED, NOTICES, OPENING, SAME, TEXTS

TRIPLE = 3
WINNOW = 3
BAND = 12
COVERAGE = 0.8
# Words, numbers and ends of sentences.
_WORDS = re.compile(rb"[a-z]+|[0-9]+|[.;!?](?!\S)")
_IGNORED = {word.encode() for word in IGNORED}
_SAME = {word.encode(): kept.encode() for kept, words in SAME.items() for word in words}
_ENDINGS = {word.encode() for word in ENDINGS}
_JOINING = {b"and", b"or"}
_BREAKS = {b".", b";", b"!", b"?"}


def default_templates() -> list[tuple[str, str]]:
    """(licence, template) of known notices, headers and full texts."""
    return [*NOTICES, *HEADERS, *TEXTS.items()]


def _canonical(words: list[bytes]) -> list[bytes]:
    return [_SAME.get(w, w) for w in words if w not in _IGNORED]


class Templates:
    """The templates' words and the index from winnowed triples to where they stand.

    Words that a template has in brackets must stand in a text without others
    between them.  A template without a licence's name is a phrase that only looks
    like a notice: it hides the notice in it.
    """

    def __init__(self, templates: list[tuple[str, str]]):
        texts, self.whole = [], []
        self.names = []
        for name, text in dict.fromkeys(templates):
            words, whole = [], []
            for i, part in enumerate(re.split(r"[\[\]]", text)):
                start = len(words)
                words += _canonical(_WORDS.findall(part.encode().lower()))
                if i % 2 and len(words) > start:
                    whole.append((start, len(words)))
            while words and words[-1] in _BREAKS:
                words.pop()
            self.names.append(name)
            texts.append(words)
            self.whole.append(whole)
        self.numbers = {w: i + 1 for i, w in enumerate(sorted({w for t in texts for w in t}))}
        self.words = [np.array([self.numbers[w] for w in t], np.int64) for t in texts]
        # What a word of a text counts as: a template's word, nothing (-1), or any other word (0).
        self.known = {**self.numbers, **{w: self.numbers[k] for w, k in _SAME.items() if k in self.numbers},
                      **dict.fromkeys(_IGNORED, -1)}
        self.opening = np.array([self.numbers.get(w, 0) for w in _canonical(_WORDS.findall(OPENING.encode().lower()))], np.int64)
        # The fewer words may have others between them, the narrower the band.
        self.bands = [min(BAND, max(len(w) - sum(e - s for s, e in whole) - 1, 0) // 4)
                      for w, whole in zip(self.words, self.whole)]
        self.index: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for k, words in enumerate(self.words):
            triples = self.triples(words)
            order = [(xxhash.xxh64_intdigest(int(t).to_bytes(8, "little")), i) for i, t in enumerate(triples.tolist())]
            chosen = {min(order[i:i + WINNOW]) for i in range(max(len(order) - WINNOW + 1, min(len(order), 1)))}
            for _, i in sorted(chosen):
                self.index[int(triples[i])].append((k, i))
        self.keys = np.array(sorted(self.index), np.int64)

    def triples(self, words: np.ndarray) -> np.ndarray:
        size = len(self.numbers) + 1
        return (words[:-2] * size + words[1:-1]) * size + words[2:]

    def candidates(self, words: np.ndarray) -> list[tuple[int, int]]:
        """(template, where it would begin) of every group of hits that one band covers."""
        triples = self.triples(words)
        hits = np.flatnonzero((words[:-2] > 0) & (words[1:-1] > 0) & (words[2:] > 0))
        hits = hits[np.isin(triples[hits], self.keys)]
        begins = defaultdict(set)
        for at in hits.tolist():
            for k, i in self.index[int(triples[at])]:
                begins[k].add(at - i)
        found = []
        for k, starts in begins.items():
            last = None
            for start in sorted(starts):
                if last is None or start > last + self.bands[k]:
                    found.append((k, start))
                    last = start
        return found

    def align(self, words: np.ndarray, k: int, start: int) -> np.ndarray:
        """Where each word of template ``k`` stands in the text from about ``start`` on; -1: nowhere."""
        own, band = self.words[k], self.bands[k]
        offsets = start - band + np.arange(2 * band + 1)
        at = np.arange(len(own))[:, None] + offsets
        same = (at >= 0) & (at < len(words)) & (words[at.clip(0, len(words) - 1)] == own[:, None])
        places = np.full(len(own), -1)
        if not band:
            places[same[:, 0]] = at[same[:, 0], 0]
            return places
        best = np.zeros((len(own) + 1, len(offsets) + 1), np.int32)
        for i in range(len(own)):
            best[i + 1, :-1] = np.maximum.accumulate(np.maximum(best[i, :-1] + same[i], best[i, 1:]))
        i, c = len(own), int(best[-1, :-1].argmax())
        while i > 0 and c >= 0 and best[i, c]:
            if same[i - 1, c] and best[i, c] == best[i - 1, c] + 1:
                i -= 1
                places[i] = at[i, c]
            elif best[i, c] == best[i - 1, c + 1]:
                i, c = i - 1, c + 1
            else:
                c -= 1
        return places

    def aligned(self, words: np.ndarray) -> list[tuple[int, float, int, str, int, int]]:
        """Matches as (-common words, -coverage, length, licence, first word, last word), the best of those that overlap.

        The one with most common words stays, then the one with the higher
        coverage, then the shortest, then the first by name.
        """
        found = []
        for k, start in self.candidates(words):
            places = self.align(words, k, start)
            common, size = places[places >= 0], len(places)
            if len(common) < COVERAGE * size or common[-1] - common[0] >= size + self.bands[k]:
                continue
            if all(places[s] >= 0 and (places[s:e] == places[s] + np.arange(e - s)).all() for s, e in self.whole[k]):
                found.append((-len(common), -len(common) / size, int(common[-1] - common[0]), self.names[k],
                              int(common[0]), int(common[-1])))
        kept: list[tuple] = []
        for match in sorted(found):
            if all(match[-1] < other[-2] or match[-2] > other[-1] for other in kept):
                kept.append(match)
        return kept

    def scan(self, text: str | None) -> list[tuple[str, float, int, int, int]]:
        """(licence, coverage, common words, begin, end) of each match; begin and end count characters.

        A notice's opening also holds for the licences that it names after "and"
        or "or"; each of them is a match of its own.
        """
        raw = (text or "").encode().lower()
        found = _WORDS.findall(raw)
        every = np.fromiter(map(self.known.get, found, repeat(0)), np.int64, len(found))
        telling = np.flatnonzero(every >= 0)
        words = every[telling]
        if len(words) < TRIPLE or not (matches := self.aligned(words)):
            return []
        longest, opened = max(map(len, self.words)), len(self.opening)
        for match in matches:
            after = match[-1] + 1
            if after < len(words) and _JOINING & set(found[telling[after - 1] + 1:telling[after]]):
                further = self.aligned(np.concatenate((self.opening, words[after:after + longest])))
                matches += [(count + opened, cover, size - opened, name, after, after + last - opened)
                            for count, cover, size, name, first, last in further if first == 0 and last >= opened]
        places = [m.span() for m in _WORDS.finditer(raw)]
        out = []
        for count, cover, _, name, first, last in sorted(matches, key=lambda m: m[-2]):
            first, last = int(telling[first]), int(telling[last])
            while last + 1 < len(found) and found[last + 1] in _ENDINGS:
                last += 1
            # What is licensed belongs to the notice, as in "This work is licensed under".
            if every[first] == self.opening[0] and first > 2 and found[first - 3] == b"this" and found[first - 1] in (b"is", b"are"):
                first -= 3
            if name:
                begin = len(raw[:places[first][0]].decode())
                out.append((name, -cover, -count, begin, begin + len(raw[places[first][0]:places[last][1]].decode())))
        return out


def matches(text: Column, templates: list[tuple[str, str]]) -> Column:
    """Array of the matches in a text column; templates are a list of bounded size that travels with the task."""
    known = Templates(templates)

    @F.pandas_udf("array<struct<license: string, coverage: double, words: int, begin: int, end: int>>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("license", "coverage", "words", "begin", "end"), m)) for m in known.scan(t)]
                          for t in texts], dtype=object)

    return of(text)


def license_scan(docs: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per match: ``doc_id``, ``license``, ``coverage``, ``words``, ``begin``, ``end``.

    Texts without a match, null and empty ones included, give no row; repeated
    rows give repeated matches.
    """
    found = matches(F.col("text"), default_templates() if templates is None else templates)
    return docs.select("doc_id", found.alias("found")).select("doc_id", F.inline("found"))
