"""Finding and masking many words in one pass over a text."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache, cached_property

import ahocorasick


#: Characters whose simple case folding Python gives neither as full folding nor as lower case.
_OTHER_FOLDS = {"\u1fd3": "\u0390", "\u1fe3": "\u03b0", "\ufb05": "\ufb06"}


@cache
def simple_folds() -> dict[int, str]:
    """For ``str.translate``: each character that Unicode simple case folding changes, with its one-character result."""
    folds = {}
    for c in map(chr, range(sys.maxunicode + 1)):
        folded = next((f for f in (_OTHER_FOLDS.get(c, c.casefold()), c.lower()) if len(f) == 1), c)
        if folded != c:
            folds[ord(c)] = folded
    return folds


class WordList:
    """Words in masking order, each in force always or from one time until another.

    An automaton finds the words that a text can hold at any step of masking.
    A match that an earlier mask completes still shows the word's other
    characters as they stood in the text, so every word is looked up by its
    longest run of characters that aren't part of the mask.

    ``keys`` name the entry of each word, in ascending order.  A list that is one
    part of several holds the keys from ``bounds[0]`` on and below ``bounds[1]``.
    """

    def __init__(
        self, words: list[str], spans: list[tuple[int, int | None]] | None = None, mask: str = "*",
        keys: list[str] | None = None, bounds: tuple[str | None, str | None] = (None, None),
    ):
        self.words, self.spans, self.mask, self.keys, self.bounds = words, spans, mask, keys, bounds

    def _run(self, word: str) -> str:
        return max(re.split(f"[{re.escape(self.mask)}]+", word), key=len) if self.mask else ""

    @cached_property
    def _index(self) -> tuple[ahocorasick.Automaton | None, list[int]]:
        """The automaton from runs to places of words, and the places of words without a run."""
        places: dict[str, list[int]] = {}
        for place, word in enumerate(self.words):
            places.setdefault(self._run(word), []).append(place)
        always = places.pop("", [])
        if not places:
            return None, always
        automaton = ahocorasick.Automaton()
        for run, owners in places.items():
            automaton.add_word(run, tuple(owners))
        automaton.make_automaton()
        return automaton, always

    def _places(self, text: str, at: int) -> Iterator[int]:
        automaton, always = self._index
        found = set(always)
        if automaton is not None:
            for owners in {owners for _, owners in automaton.iter(text)}:
                found.update(owners)
        for place in sorted(found):
            if self.spans is not None:
                start, end = self.spans[place]
                if at < start or (end is not None and at >= end):
                    continue
            yield place

    def mask_text(self, text: str | None, at: int = 0) -> str | None:
        """``text`` with every word in force at ``at`` replaced by the mask, one word after another."""
        if text is not None:
            for place in self._places(text, at):
                text = text.replace(self.words[place], self.mask)
        return text

    def find(self, text: str | None, at: int = 0) -> list[str]:
        """The words in force at ``at`` that occur in ``text``, in masking order."""
        return [] if text is None else [self.words[p] for p in self._places(text, at) if self.words[p] in text]

    def trace(self, text: str | None, at: int = 0) -> tuple[str | None, list[str]]:
        """The masked text, and the keys of the words that changed it when their turn came."""
        changed = []
        if text is not None:
            for place in self._places(text, at):
                after = text.replace(self.words[place], self.mask)
                if after != text:
                    changed.append(self.keys[place])
                text = after
        return text, changed

    def reachable(self, text: str | None) -> list[str]:
        """The keys of all words that can change ``text`` before or after other words have masked it."""
        return [] if text is None else sorted({self.keys[p] for p in self._places(text, 0)})

    def mask_with(self, text: str | None, added: str) -> str | None:
        """``text`` masked as if the entry ``added`` held that same word, in place of what it may hold now."""
        if text is None:
            return None
        first, end = self.bounds
        due = (first is None or added >= first) and (end is None or added < end)
        for place in self._places(text, 0):
            if due and self.keys[place] >= added:
                text, due = text.replace(added, self.mask), False
            if self.keys[place] != added:
                text = text.replace(self.words[place], self.mask)
        return text.replace(added, self.mask) if due else text

    @cached_property
    def _folded(self) -> ahocorasick.Automaton:
        """An automaton from case-folded words to the words that fold so."""
        owners: dict[str, list[str]] = {}
        for word in self.words:
            owners.setdefault(word.translate(simple_folds()), []).append(word)
        automaton = ahocorasick.Automaton()
        for folded, words in owners.items():
            automaton.add_word(folded, tuple(words))
        automaton.make_automaton()
        return automaton

    def case_variants(self, text: str | None) -> list[tuple[str, str]]:
        """Distinct (word, form): stretches of ``text`` that differ from a word in letter case only."""
        if text is None:
            return []
        found = set()
        for end, words in self._folded.iter(text.translate(simple_folds())):
            form = text[end + 1 - len(words[0]) : end + 1]
            found.update((word, form) for word in words if word != form)
        return sorted(found)


def _in_word(character: str) -> bool:
    return unicodedata.category(character)[0] in "LN"


def cuts_word(text: str, word: str) -> bool:
    """Whether ``word`` occurs in ``text`` with letters or digits on both sides of its start or of its end."""
    at = text.find(word)
    while at >= 0:
        for edge in (at, at + len(word)):
            if 0 < edge < len(text) and _in_word(text[edge - 1]) and _in_word(text[edge]):
                return True
        at = text.find(word, at + 1)
    return False
