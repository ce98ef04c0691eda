"""A weighted lexicon with exception phrases, matched in one pass by an Aho-Corasick automaton."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from ahocorasick import Automaton

from tallyhouse.llm.folding import normalize_text

# Length normalization only applies to texts with more than this many words.
_SHORT_TEXT_WORDS = 100


@dataclass(frozen=True)
class Lexicon:
    """Terms with non-negative weights, and exception phrases that suppress the matches they contain.

    Both match whole words or phrases after normalization. A trailing ``*`` makes the last word a prefix match.
    If several terms normalize to the same pattern, the one with the highest weight is used.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()

    def __post_init__(self) -> None:
        if not all(weight >= 0 for weight in self.weights.values()):
            raise ValueError("weights must not be negative")


class LexiconMatcher:
    """A lexicon compiled for matching against normalized text."""

    def __init__(self, lexicon: Lexicon):
        self._weights = lexicon.weights
        self._automaton = Automaton()
        terms = sorted(lexicon.weights, key=lexicon.weights.get)
        for entry, term in [
            *zip(terms, terms),
            *((phrase, None) for phrase in lexicon.exceptions),
        ]:
            if (pattern := pattern_of(entry)).strip():
                self._automaton.add_word(pattern, (len(pattern), term))
        self._automaton.make_automaton()

    def find(self, normalized_text: str) -> list[tuple[int, int, str]]:
        """Return ``(start, end, term)`` for each match not covered by an exception. Spans include boundary spaces."""
        if not len(self._automaton):
            return []
        matches = [
            (last + 1 - length, last + 1, term)
            for last, (length, term) in self._automaton.iter(normalized_text)
        ]
        valid_matches, exception_end = [], 0
        for start, end, term in sorted(
            matches, key=lambda match: (match[0], -match[1])
        ):
            if term is None:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                valid_matches.append((start, end, term))
        return valid_matches

    def score(self, normalized_text: str) -> float:
        """Return ``1 - exp(-x ** 2)``, where ``x`` is the total matched weight divided by ``length_factor``.

        Squaring makes a low-weight term contribute little on its own and more when other terms also match.
        """
        weight = sum(self._weights[term] for _, _, term in self.find(normalized_text))
        return (
            -math.expm1(-((weight / length_factor(normalized_text)) ** 2))
            if weight
            else 0.0
        )


def pattern_of(entry: str) -> str:
    """Return the pattern that matches a term or exception phrase in normalized text."""
    return (
        normalize_text(entry).rstrip() if entry.endswith("*") else normalize_text(entry)
    )


def length_factor(normalized_text: str) -> float:
    """Return the divisor for matched weight. It grows as the square root of length so padding cannot hide abuse."""
    return math.sqrt(max((normalized_text.count(" ") - 1) / _SHORT_TEXT_WORDS, 1))
