"""Lookup tables for a byte-level BPE tokenizer, and a backtracking encoder for single pre-tokens.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, meaning that
encoding just that pair's bytes yields the same two tokens (Berglund and van der Merwe, "Formalizing BPE Tokenization",
2023). The encoder therefore picks the longest token compatible with the previous one, and backtracks if there is none.
"""

from __future__ import annotations

import json
import math
import os
from functools import lru_cache
from types import SimpleNamespace

import ahocorasick
import pyarrow as pa

from matchform.llm.pretokens import build_character_classes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_NUM_BYTE_TOKENS = 256
_PAIR_CACHE_SIZE = 500_000

# Bytes that tokenizer files store as their own code point. The others map to U+0100 and up, in order.
_PRINTABLE_BYTES = frozenset(
    (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
)


class PairTable(dict):
    """A bounded, lazily populated cache of token pair compatibility.

    Tokens are identified by rank: the 256 byte tokens first, then merged tokens in merge order.
    """

    def __init__(
        self, merges: dict[tuple[int, int], int], parts: list[tuple[int, int] | None]
    ):
        self.merges, self.parts = merges, parts

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= _PAIR_CACHE_SIZE:
            self.clear()
        self[pair] = compatible = self.border_survives(*pair)
        return compatible

    def border_survives(self, left: int, right: int) -> bool:
        """Check that no merge across the token boundary takes priority, undoing both tokens' merges in reverse order."""
        rank_limit = math.inf
        while self.merges.get((left, right), math.inf) >= rank_limit:
            if left < _NUM_BYTE_TOKENS and right < _NUM_BYTE_TOKENS:
                return True
            if left > right:
                rank_limit, left = left, self.parts[left][1]
            else:
                # Merges of equal rank apply left to right, so the cross-boundary merge wins a tie with this one.
                rank_limit = right + 1
                right = self.parts[right][0]
        return False


class Encoder:
    """Encodes pre-tokens using the lookup tables from ``load_vocabulary``."""

    def __init__(self, vocabulary: SimpleNamespace):
        self.vocabulary = vocabulary
        self.compatible = PairTable(vocabulary.merges, vocabulary.parts)

    def encode(self, pretoken: bytes) -> list[int]:
        """Return the token ids of a non-empty pre-token. Runs in linear time, since no position is entered twice."""
        vocabulary = self.vocabulary
        compatible = self.compatible
        if pretoken in vocabulary.specials:
            return [vocabulary.specials[pretoken]]
        sizes = vocabulary.sizes
        prefix_tokens = vocabulary.shorter

        longest_matches = list(pretoken)
        for last_idx, token in vocabulary.automaton.iter(pretoken.decode("latin-1")):
            longest_matches[last_idx + 1 - sizes[token]] = token

        tokens, dead_ends = [], set()
        position, token = 0, longest_matches[0]
        while True:
            end = position + sizes[token]
            if end not in dead_ends and (not tokens or compatible[tokens[-1], token]):
                tokens.append(token)
                if end == len(pretoken):
                    return [vocabulary.ids[token] for token in tokens]
                position, token = end, longest_matches[end]
                continue
            while token < _NUM_BYTE_TOKENS:
                dead_ends.add(position)
                token = tokens.pop()
                position -= sizes[token]
            token = prefix_tokens[token]


def _validate_byte_level_bpe(config: dict, path: str) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += [
        token.get(name)
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")


def _build_byte_decoder() -> dict[int, int]:
    """Map each code point used in serialized tokens to the byte it represents."""
    unprintable = [
        byte for byte in range(_NUM_BYTE_TOKENS) if byte not in _PRINTABLE_BYTES
    ]
    return {byte: byte for byte in _PRINTABLE_BYTES} | dict(
        enumerate(unprintable, _NUM_BYTE_TOKENS)
    )


@lru_cache(maxsize=2)
def _load(path: str) -> SimpleNamespace:
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    _validate_byte_level_bpe(config, path)

    # Represent byte strings as Latin-1 text while building the tables, because the automaton requires text.
    byte_decoder = _build_byte_decoder()
    ids = {
        token_text.translate(byte_decoder): token_id
        for token_text, token_id in config["model"]["vocab"].items()
    }
    ranks = {chr(byte): byte for byte in range(_NUM_BYTE_TOKENS)}
    defined_tokens = set(ranks)
    pairs = PairTable({}, [None] * _NUM_BYTE_TOKENS)
    for merge in config["model"]["merges"]:
        left, right = (
            part.translate(byte_decoder)
            for part in (merge.split(" ") if isinstance(merge, str) else merge)
        )
        if not {left, right} <= defined_tokens:
            raise ValueError(
                f"{path} lists a merge before the merges that make its parts."
            )
        defined_tokens.add(left + right)
        # A merge that is always preempted by an earlier one is unreachable, so the encoder must not use its token.
        if (
            left in ranks
            and right in ranks
            and pairs.border_survives(ranks[left], ranks[right])
        ):
            pairs.parts.append((ranks[left], ranks[right]))
            pairs.merges[pairs.parts[-1]] = ranks[left + right] = len(ranks)

    automaton = ahocorasick.Automaton()
    for token, rank in ranks.items():
        automaton.add_word(token, rank)
    automaton.make_automaton()

    def find_longest_prefix(token: str) -> int | None:
        return next(
            (
                ranks[token[:size]]
                for size in range(len(token) - 1, 0, -1)
                if token[:size] in ranks
            ),
            None,
        )

    special_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    bytes_by_id = {token_id: token for token, token_id in special_tokens.items()}
    bytes_by_id |= {
        token_id: token.encode("latin-1")
        for token, token_id in ids.items()
        if token_id not in bytes_by_id
    }
    return SimpleNamespace(
        automaton=automaton,
        merges=pairs.merges,
        parts=pairs.parts,
        sizes=[len(token) for token in ranks],
        shorter=[find_longest_prefix(token) for token in ranks],
        ids=[ids[token] for token in ranks],
        specials=special_tokens,
        token_bytes=pa.array(
            [
                bytes_by_id.get(token_id, b"")
                for token_id in range(max(bytes_by_id) + 2)
            ],
            pa.binary(),
        ),
        classes=build_character_classes(),
    )


def load_vocabulary(path: str | None = None) -> SimpleNamespace:
    """Load a tokenizers ``.json`` file, by default the 50k one in ``$TOKENIZER_DIR``, as broadcastable lookup tables.

    ``parts``, ``sizes``, ``shorter`` (the longest proper prefix token) and ``ids`` are indexed by rank. ``token_bytes``
    is the offset table for decoding, indexed by id, with an empty last entry for unknown ids.
    """
    return _load(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
