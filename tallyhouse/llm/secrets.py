"""Finding credentials by their form and by the Shannon entropy of a sliding window, in SQL expressions alone."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_letters, ascii_uppercase, digits, hexdigits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import indicator
from tallyhouse.llm.corpus import select_keyed_texts
from tallyhouse.llm.expressions import let, find_regex_matches


@dataclass(frozen=True)
class SecretPattern:
    """A known shape of secret: a match of ``pattern`` whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class EntropyRule:
    """A run of ``alphabet`` is suspect if some ``window`` characters of it reach ``min_bits`` per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)

# Each threshold lies about two standard deviations below the entropy of a random window of its class.
ENTROPY_RULES = (
    EntropyRule("entropy_hex", hexdigits, 24, 3.1),
    EntropyRule("entropy_base36", ascii_uppercase + digits, 20, 3.6),
    EntropyRule("entropy_base64", ascii_letters + digits + "+/_-", 24, 4.0),
)

# Strings of high entropy that are no secrets.
ALLOW_LIST = (
    r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",  # UUIDs
    r"^sha(1|256|384|512)-",  # integrity digests of web resources
    r"(?i)example|sample|dummy|placeholder",  # values from documentation
    r"(?i)abcdefgh|01234567|12345678|qwertyui",  # alphabets and keyboard rows
    r"^(?:[A-Z]?[a-z]{2,}+|[0-9]{1,4}+(?![A-Za-z])|[/_-])++$",  # words, identifiers and paths
    r"^[A-Z_-]+$",  # words and constants in capitals
)

# Entropy is kept in whole multiples of this part of a bit, so that no error builds up as the window slides.
_FIXED_POINT_SCALE = 1 << 24


def scan_secrets(
    documents: DataFrame,
    forms: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[EntropyRule] = ENTROPY_RULES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """``doc_id, findings`` for every row, in one pass without a shuffle.

    A finding is ``(start, priority, end, kind, entropy)``: code points with the end excluded, ordered by start and
    then by the order of ``forms`` and ``classes``. A form's finding spans its whole match and has no entropy; a
    class's finding spans the whole run. The allow-list suppresses runs only, never a form.

    Null and empty texts have no findings. Texts are scanned whole. Rows are independent, so null or repeated ids
    pass through, other columns are ignored and an empty table gives an empty result.
    """
    text = F.col("text")
    by_form = [
        _find_pattern_secrets(text, form, priority)
        for priority, form in enumerate(forms)
    ]
    by_entropy = [
        _find_high_entropy_secrets(text, chars, allow_list, priority)
        for priority, chars in enumerate(classes, len(forms))
    ]
    return select_keyed_texts(documents).select(
        "doc_id", F.sort_array(F.concat(*by_form, *by_entropy)).alias("findings")
    )


def max_window_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """The highest entropy, in bits per character, of any window of a string that fills at least one.

    With counts ``c``, a window's entropy is ``log2(window) - sum(c * log2(c)) / window``. One step changes only the
    counts of the characters that enter and leave, and the sum follows from a table of its increments.
    """
    terms = [
        round(count * math.log2(count) * _FIXED_POINT_SCALE) if count else 0
        for count in range(window + 1)
    ]
    increments = F.array(
        *(F.lit(after - before).cast("long") for before, after in zip(terms, terms[1:]))
    )

    def state(counts: Column, total: Column, lowest: Column) -> Column:
        return F.struct(
            counts.alias("counts"),
            total.cast("long").alias("total"),
            lowest.cast("long").alias("lowest"),
        )

    def slide_over(codes: Column) -> Column:
        def step(before: Column, position: Column) -> Column:
            counts = before["counts"]
            entering = F.get(codes, position)
            leaving = F.get(codes, position - window)
            gained = F.get(increments, F.get(counts, entering))
            lost = F.coalesce(F.get(increments, F.get(counts, leaving) - 1), F.lit(0))
            total = before["total"] + F.when(entering == leaving, 0).otherwise(
                gained - lost
            )
            counts = F.transform(
                counts,
                lambda n, code: n
                + indicator(code == entering)
                - indicator(code == leaving),
            )
            return state(
                counts,
                total,
                F.when(position >= window - 1, F.least(before["lowest"], total)),
            )

        empty = state(F.array_repeat(F.lit(0), len(alphabet)), F.lit(0), F.lit(None))
        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), empty, step)[
            "lowest"
        ]

    codes = F.transform(
        F.split(candidate, ""),
        lambda character: F.instr(F.lit(alphabet), character) - 1,
    )
    return math.log2(window) - let(codes, slide_over) / float(
        window * _FIXED_POINT_SCALE
    )


def _find_pattern_secrets(text: Column, form: SecretPattern, priority: int) -> Column:
    def is_long_enough(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["value"], form.pattern, form.group))
            >= form.min_length
        )

    matches = F.filter(find_regex_matches(text, form.pattern), is_long_enough)
    return F.transform(
        matches, lambda match: _build_finding(match, priority, form.kind, F.lit(None))
    )


def _find_high_entropy_secrets(
    text: Column, chars: EntropyRule, allow_list: Sequence[str], priority: int
) -> Column:
    def measure(run: Column) -> Column:
        return _build_finding(
            run,
            priority,
            chars.kind,
            max_window_entropy(run["value"], chars.alphabet, chars.window),
        )

    runs = find_regex_matches(text, f"[{re.escape(chars.alphabet)}]{{{chars.window},}}")
    if allow_list:
        runs = F.filter(
            runs,
            lambda run: ~run["value"].rlike(
                "|".join(f"(?:{entry})" for entry in allow_list)
            ),
        )
    return F.filter(
        F.transform(runs, measure), lambda finding: finding["entropy"] >= chars.min_bits
    )


def _build_finding(match: Column, priority: int, kind: str, entropy: Column) -> Column:
    return F.struct(
        match["start"].alias("start"),
        F.lit(priority).alias("priority"),
        match["end"].alias("end"),
        F.lit(kind).alias("kind"),
        entropy.cast("double").alias("entropy"),
    )
