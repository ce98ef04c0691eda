"""Deterministic transducer that counts tokens for a byte-pair encoding (BPE) tokenizer with an end-of-word suffix.

A token sequence is the BPE encoding of its text if and only if BPE would leave every adjacent pair unchanged (Berglund
and van der Merwe, 2023). A state therefore only tracks the active hypotheses for where the current token starts. Each
holds a vocabulary trie node, the previous token, and a pending token count relative to the hypothesis with the fewest
tokens. The count shared by all hypotheses is emitted. Lowercasing and pre-tokenization run first, as separate small
state machines.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import cache, lru_cache

from tokenizers import Tokenizer, normalizers

TokenHypotheses = tuple[tuple[int, int, int], ...]
State = tuple[int, TokenHypotheses]

# Pre-tokenizer modes, also used as character classes.
BETWEEN, LETTERS, SIGNS, DIGIT, APOSTROPHE = range(5)

# Placeholder for a special token in preprocessed text. It is a lone surrogate, so it never occurs in valid text.
SPECIAL_TOKEN_MARKER = "\ud800"

_ROOT, _NO_TOKEN = 0, -1
_INITIAL_HYPOTHESES: TokenHypotheses = ((_ROOT, _NO_TOKEN, 0),)
START_STATE: State = (BETWEEN, _INITIAL_HYPOTHESES)

# The supported normalizer and pre-tokenizer configuration, as it appears in the tokenizer JSON.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_SPLIT_PATTERN = "|".join(_CONTRACTIONS) + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Contraction prefixes that the pre-tokenizer buffers, one per mode starting at APOSTROPHE.
_CONTRACTION_PREFIXES = ("'", "'r", "'v", "'l")


class WordTransducer:
    """Counts the tokens in one word, byte by byte. Token IDs are assigned in merge order."""

    def __init__(self, merges: list[list[str]], word_suffix: str):
        alphabet = _bytes_to_unicode()
        vocab = {
            symbol: i
            for i, symbol in enumerate(
                [*alphabet, *(char + word_suffix for char in alphabet)]
            )
        }
        token_bytes = [bytes([i % 256]) for i in range(512)]
        ends_word = [i >= 256 for i in range(512)]
        reachable = [True] * 512
        self._halves: list[tuple[int, int] | None] = [None] * 512
        self._merged: dict[tuple[int, int], int] = {}
        for left, right in merges:
            if left + right in vocab or left not in vocab or right not in vocab:
                raise ValueError("every merge must make a new token from earlier ones")
            first, second = pair = vocab[left], vocab[right]
            reachable.append(
                reachable[first]
                and reachable[second]
                and not ends_word[first]
                and self._stays_apart(*pair)
            )
            self._merged[pair] = vocab[left + right] = len(token_bytes)
            self._halves.append(pair)
            token_bytes.append(token_bytes[first] + token_bytes[second])
            ends_word.append(ends_word[second])

        self._child: dict[int, int] = {}
        self._inner_token: dict[int, int] = {}
        self._last_token: dict[int, int] = {}
        for token in (
            token for token, is_reachable in enumerate(reachable) if is_reachable
        ):
            node = _ROOT
            for byte in token_bytes[token]:
                node = self._child.setdefault(node << 8 | byte, len(self._child) + 1)
            (self._last_token if ends_word[token] else self._inner_token)[node] = token
        self._open_nodes = {edge >> 8 for edge in self._child} | self._last_token.keys()
        self._may_follow = lru_cache(maxsize=1 << 17)(self._stays_apart)

    def read(
        self, hypotheses: TokenHypotheses, data: bytes
    ) -> tuple[TokenHypotheses, int]:
        """Consume more bytes of the word and return the updated hypotheses and the number of tokens emitted."""
        emitted = 0
        for byte in data:
            active, new_hyp = [], None
            for node, prev, pending in hypotheses:
                node = self._child.get(node << 8 | byte)
                if node in self._open_nodes:
                    active.append((node, prev, pending))
                if (
                    new_hyp is None
                    and node in self._inner_token
                    and self._may_follow(prev, self._inner_token[node])
                ):
                    new_hyp = (_ROOT, self._inner_token[node], pending + 1)
            active.append(new_hyp)
            shared = min([pending for _, _, pending in active])
            hypotheses = tuple(
                [(node, prev, pending - shared) for node, prev, pending in active]
                if shared
                else active
            )
            emitted += shared
        return hypotheses, emitted

    def close(self, hypotheses: TokenHypotheses) -> int:
        """Return the number of tokens left to emit at the end of the word."""
        for node, prev, pending in hypotheses:
            if node in self._last_token and self._may_follow(
                prev, self._last_token[node]
            ):
                return pending + 1
        return 0

    def _stays_apart(self, left: int, right: int) -> bool:
        """Undo both tokens' merges in reverse order and check that no merge across their boundary takes priority."""
        rank_limit = len(self._halves)
        while left != _NO_TOKEN:
            if self._merged.get((left, right), rank_limit) < rank_limit:
                return False
            if self._halves[max(left, right)] is None:
                break
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                rank_limit = right + 1
                right = self._halves[right][0]
        return True


class TextTransducer:
    """Counts tokens in preprocessed text, character by character. Whitespace resets any state to ``START_STATE``."""

    def __init__(self, definition: str):
        config = check_compilable(definition)
        self._words = WordTransducer(
            config["model"]["merges"], config["model"]["end_of_word_suffix"]
        )
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        # Use the tokenizers library for character classes and casing, since its Unicode version differs from Python's.
        splitter_config = {
            **config,
            "added_tokens": [],
            "model": {**config["model"], "vocab": {}, "merges": []},
        }
        self._splitter = Tokenizer.from_str(json.dumps(splitter_config)).pre_tokenizer
        self._lowered = cache(self._classify)

    def prepare(self, text: str) -> str:
        """Replace special tokens with a marker and normalize to NFC, the two steps that span multiple characters."""
        parts = self._special.split(text)
        nfc = normalizers.NFC()
        normalized = (
            part if unicodedata.is_normalized("NFC", part) else nfc.normalize_str(part)
            for part in parts
        )
        return SPECIAL_TOKEN_MARKER.join(normalized)

    def step(self, state: State, char: str) -> tuple[State, int]:
        """Consume one character and return the next state and the number of tokens emitted."""
        if char == SPECIAL_TOKEN_MARKER:
            return START_STATE, self.step(state, " ")[1] + 1
        emitted = 0
        for lowered, char_class in self._lowered(char):
            state, count = self._split(state, lowered, char_class)
            emitted += count
        return state, emitted

    def _split(self, state: State, char: str, char_class: int) -> tuple[State, int]:
        mode, hypotheses = state
        if mode >= APOSTROPHE:
            return self._after_apostrophe(
                _CONTRACTION_PREFIXES[mode - APOSTROPHE], char, char_class
            )
        flushed = 0
        if char_class != mode:
            flushed = self._words.close(hypotheses)
            hypotheses = _INITIAL_HYPOTHESES
            if char == "'":
                return (APOSTROPHE, hypotheses), flushed
        if char_class == BETWEEN:
            return START_STATE, flushed
        if char_class == DIGIT:
            return START_STATE, flushed + self._whole_word(char)
        hypotheses, emitted = self._words.read(hypotheses, char.encode())
        return (char_class, hypotheses), flushed + emitted

    def _after_apostrophe(
        self, prefix: str, char: str, char_class: int
    ) -> tuple[State, int]:
        if prefix + char in _CONTRACTIONS:
            return START_STATE, self._whole_word(prefix + char)
        if prefix + char in _CONTRACTION_PREFIXES:
            return (
                APOSTROPHE + _CONTRACTION_PREFIXES.index(prefix + char),
                _INITIAL_HYPOTHESES,
            ), 0
        hypotheses, emitted = self._words.read(_INITIAL_HYPOTHESES, b"'")
        state = SIGNS, hypotheses
        for replayed in [
            *((letter, LETTERS) for letter in prefix[1:]),
            (char, char_class),
        ]:
            state, count = self._split(state, *replayed)
            emitted += count
        return state, emitted

    def _whole_word(self, word: str) -> int:
        hypotheses, emitted = self._words.read(_INITIAL_HYPOTHESES, word.encode())
        return emitted + self._words.close(hypotheses)

    def _classify(self, char: str) -> list[tuple[str, int]]:
        """Lowercase a character, which may yield several, and return each with its pre-tokenizer character class."""
        class_by_word_count = {1: LETTERS, 2: BETWEEN, 3: SIGNS, 4: DIGIT}
        lowered = normalizers.Lowercase().normalize_str(char)
        return [
            (c, class_by_word_count[len(self._splitter.pre_tokenize_str(f"a{c}{c}a"))])
            for c in lowered
        ]


def check_compilable(definition: str) -> dict:
    """Parse and return a tokenizer's JSON definition. Raise ``ValueError`` if this module cannot compile it."""
    config = json.loads(definition)
    model = config["model"]
    flags = ("normalized", "lstrip", "rstrip", "single_word")
    if not (
        (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and model.get("end_of_word_suffix")
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and not any(token[flag] for token in config["added_tokens"] for flag in flags)
    ):
        raise ValueError(
            "only a lower-casing byte-level BPE with an end-of-word suffix can be compiled"
        )
    return config


def _bytes_to_unicode() -> list[str]:
    """Return the byte-level alphabet: printable non-space bytes map to themselves, others to code points from 256."""
    placeholders = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(placeholders)
        for byte in range(256)
    ]
