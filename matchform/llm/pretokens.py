r"""Vectorised pre-tokenization of text batches for byte-level BPE.

The splits match ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``. Each boundary depends
only on the classes of neighbouring characters, so all boundaries are found with a few array comparisons.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Collection
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.normalizers import Replace

from matchform.llm.buffers import build_binary_array, flatten_binary_array

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def to_code_points(text: str) -> np.ndarray:
    """Convert ``text`` to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def build_character_classes() -> np.ndarray:
    """Return the class of every code point, using the tokenizers library's Unicode version rather than Python's."""
    all_chars = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, negated_pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        classes[
            to_code_points(Replace(Regex(negated_pattern), "").normalize_str(all_chars))
        ] = char_class
    return classes


def _find_special_token_spans(
    data: bytes, bounds: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    """Return the byte ranges of the special tokens within each text, using leftmost-longest matching."""
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
    )
    text_spans = (
        pairwise(bounds.tolist())
        if any(token in data for token in special_tokens)
        else ()
    )
    spans = [
        match.span()
        for start, end in text_spans
        for match in pattern.finditer(data, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _find_pretoken_boundaries(
    code_points: np.ndarray, char_classes: np.ndarray, hard_boundaries: np.ndarray
) -> np.ndarray:
    """Return a mask of the characters that start a pre-token. No rule may look across ``hard_boundaries``."""
    boundaries = hard_boundaries.copy()
    is_space = char_classes == _SPACE
    # A change of character class starts a pre-token, except that a space attaches to the token after it.
    boundaries[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    # Split off the last character of a whitespace run if more text follows.
    boundaries[:-2] |= is_space[:-1] & ~is_space[1:] & ~hard_boundaries[1:-1]
    apostrophes = np.flatnonzero(boundaries[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~hard_boundaries[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        boundaries[matches + 1] = False
        boundaries[matches + 1 + len(suffix)] = True
    return boundaries


def split_pretokens(
    texts: pa.Array, classes: np.ndarray, special_tokens: Collection[bytes]
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the pre-tokens of UTF-8 ``texts`` in order, and each text's offsets. Special tokens are never split."""
    data, bounds = flatten_binary_array(texts)
    raw = data.tobytes()
    code_points = to_code_points(raw.decode())
    byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    special_spans = np.searchsorted(
        byte_offsets, _find_special_token_spans(raw, bounds, special_tokens)
    )

    hard_boundaries = np.zeros(len(byte_offsets), bool)
    hard_boundaries[np.searchsorted(byte_offsets, bounds)] = True
    hard_boundaries[special_spans] = True
    boundaries = _find_pretoken_boundaries(
        code_points, classes[code_points], hard_boundaries
    )
    for start, end in special_spans.tolist():
        boundaries[start + 1 : end] = False

    starts = byte_offsets[boundaries]
    return build_binary_array(data, starts).dictionary_encode(), np.searchsorted(
        starts, bounds
    )
