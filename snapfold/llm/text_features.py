"""Language-agnostic, document-level features for distinguishing prose from low-quality text."""

import unicodedata
from collections import Counter
from collections.abc import Iterable
from operator import eq

import numpy as np

_CLASSES = ("upper", "letter", "digit", "space", "stop", "comma", "symbol")
_STOPS = ".!?…。！？"
_COMMAS = ",;:'\"()-–—‘’“”«»，、"

FEATURES = (
    *(f"{name}_share" for name in _CLASSES),
    "log_words",
    "mean_word_length",
    "short_word_share",
    "plain_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "log_words_per_line",
    "distinct_line_share",
    "closed_line_share",
)


def character_classes() -> np.ndarray:
    """Build a character class lookup table for the Basic Multilingual Plane.

    Higher code points map to the last entry.
    """
    class_ids = (
        _CLASSES.index(_classify_character(chr(code))) for code in range(1 << 16)
    )
    return np.fromiter(class_ids, np.uint8)


def feature_matrix(texts: Iterable[str], char_classes: np.ndarray) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Empty texts produce all zeros."""
    return np.array([_features(text, char_classes) for text in texts]).reshape(
        -1, len(FEATURES)
    )


def _features(text: str, char_classes: np.ndarray) -> list[float]:
    class_ids = char_classes.take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
    )
    in_word = np.concatenate([[False], class_ids != _CLASSES.index("space"), [False]])
    word_lengths = np.diff(np.flatnonzero(in_word[1:] != in_word[:-1]))[::2]
    words = text.split()
    word_counts = Counter(words)
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    n_words = max(1, len(words))
    n_lines = max(1, len(lines))
    return [
        *np.bincount(class_ids, minlength=len(_CLASSES)) / max(1, len(text)),
        np.log1p(len(words)),
        word_lengths.sum() / n_words,
        np.count_nonzero(word_lengths <= 3) / n_words,
        sum(map(str.isalpha, words)) / n_words,
        len(word_counts) / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        np.log1p(len(words) / n_lines),
        len(set(lines)) / n_lines,
        sum(line[-1] in _STOPS for line in lines) / n_lines,
    ]


def _classify_character(character: str) -> str:
    category = unicodedata.category(character)
    if character.isspace():
        return "space"
    if character in _STOPS:
        return "stop"
    if character in _COMMAS:
        return "comma"
    if category == "Lu":
        return "upper"
    return {"L": "letter", "M": "letter", "N": "digit"}.get(category[0], "symbol")
