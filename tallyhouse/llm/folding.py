"""Normalize obfuscated text (homoglyphs, leetspeak, invisible characters) to a canonical spelling."""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np

# Cyrillic, Greek and Latin homoglyphs of ASCII letters. Lowercase l, uppercase I and 1 look alike, so all map to i.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "вВьβΒ",
    "c": "сСς",
    "d": "ԁđ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һнНΗ",
    "i": "іІιΙılLłŁӏ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟøØ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}

# Digits and symbols used in place of letters.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "@": "a",
}

_DROPPED, _SPACE, _UNKNOWN = 0, ord(" "), -1
_HOMOGLYPH_TO_ASCII = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_SUBSTITUTION_TABLE = np.array(
    [ord(LEET_SUBSTITUTIONS.get(chr(code), chr(code))) for code in range(ord("A"))]
)


def normalize_text(text: str) -> str:
    """Return the normalized lowercase words, separated by single spaces and padded with one space at each end.

    Invisible characters and leftover combining marks are removed, and homoglyphs are mapped to ASCII. Accented letters
    are preserved because they distinguish words. Leetspeak digits are replaced only in words that contain a letter, so
    numbers are unchanged. Leetspeak symbols are replaced inside a word, and ``$`` also at the start of one.
    """
    code_points = np.frombuffer(
        f" {unicodedata.normalize('NFKC', text)} ".encode("utf-32-le", "surrogatepass"),
        "<i4",
    )
    table = _get_normalization_table()
    normalized = table.take(code_points)
    if normalized.min() <= _DROPPED:
        for code in np.unique(code_points[normalized == _UNKNOWN]).tolist():
            table[code] = _normalize_character(chr(code))
        normalized = table.take(code_points)
        normalized = normalized[normalized != _DROPPED]
    if len(
        positions := np.flatnonzero(
            (normalized > _SPACE) & (normalized < len(_SUBSTITUTION_TABLE))
        )
    ):
        _apply_substitutions(normalized, positions)
    is_non_space = normalized != _SPACE
    return " " + normalized[1:][is_non_space[1:] | is_non_space[:-1]].tobytes().decode(
        "utf-32-le"
    )


def _apply_substitutions(code_points: np.ndarray, positions: np.ndarray) -> None:
    is_letter = code_points >= len(_SUBSTITUTION_TABLE)
    is_alphanumeric = is_letter | (code_points >= ord("0")) & (code_points <= ord("9"))
    symbol_positions = positions[~is_alphanumeric[positions]]
    is_leet_symbol = is_alphanumeric[symbol_positions + 1] & (
        is_alphanumeric[symbol_positions - 1]
        | (code_points[symbol_positions] == ord("$"))
    )
    code_points[symbol_positions[~is_leet_symbol]] = _SPACE
    space_positions = np.flatnonzero(code_points == _SPACE)
    positions = positions[
        np.logical_or.reduceat(is_letter, space_positions)[
            np.searchsorted(space_positions, positions, "right") - 1
        ]
    ]
    code_points[positions] = _SUBSTITUTION_TABLE[code_points[positions]]


@cache
def _get_normalization_table() -> np.ndarray:
    """Return the shared lookup table of normalized code points, which ``normalize_text`` populates lazily."""
    return np.full(0x110000, _UNKNOWN, "<i4")


def _normalize_character(character: str) -> int:
    if unicodedata.category(character) in ("Mn", "Me", "Cf"):
        return _DROPPED
    if character in _HOMOGLYPH_TO_ASCII:
        return ord(_HOMOGLYPH_TO_ASCII[character])
    is_word_character = (
        character in LEET_SUBSTITUTIONS or unicodedata.category(character)[0] in "LMN"
    )
    return ord(character.lower()[0]) if is_word_character else _SPACE
