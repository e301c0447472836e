"""Detect credentials in text, including inside nested URL, Unicode, base64 and compression layers.

A worklist is seeded with the source text. Each dequeued layer is scanned, and anything a decoder extracts from it
is enqueued, until no new layers appear. Layers are deduplicated by content and source span, which breaks cycles.
Every match is mapped back through its layers to the corresponding span of the source text.

Documents are processed within their input partition, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from matchform.llm.corpus import pack_columns, unpack_columns, sanitize_text
from matchform.llm.encodings import ANY_ENCODING_PATTERN, DECODERS, SpanMapper

# Secret kind -> (regex whose capture group is the secret value, minimum length of that value).
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
UNSCANNED = "unscanned"
SECRET_KINDS = (*RULES, UNSCANNED)

# Decode budget in characters, shared by all layers of a text: a base amount plus an allowance per source character.
ROOM, ROOM_PER_CHARACTER = 32 << 20, 32

REDACTION_MARKER = "[SECRET]"

_PATTERNS = {
    kind: (re.compile(pattern, re.ASCII), min_length)
    for kind, (pattern, min_length) in RULES.items()
}
_PREFILTER_PATTERN = "|".join(
    [*(pattern for pattern, _ in RULES.values()), ANY_ENCODING_PATTERN]
)
_MIN_DECODE_STEP_COST = 32
_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, layers: array<string>>>"
)


class _LayerOrigin(NamedTuple):
    """Lineage of a decoded layer: its decoder, the span mapping to its parent layer, and the parent's origin."""

    decoder: str
    locate: SpanMapper
    outer: _LayerOrigin | None


def _resolve_source_span(
    origin: _LayerOrigin | None, start: int, end: int
) -> tuple[int, int, list[str]]:
    """Map a layer's span back to the source text and return it with the decoder chain, outermost first."""
    decoders = []
    while origin:
        start, end = origin.locate(start, end)
        decoders.append(origin.decoder)
        origin = origin.outer
    return start, end, decoders[::-1]


def _find_plaintext_secrets(
    text: str, whole_matches: bool
) -> Iterator[tuple[str, str, int, int]]:
    for kind, (pattern, min_length) in _PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[1]) >= min_length:
                yield kind, match[1], *match.span(0 if whole_matches else 1)


def iter_secret_matches(
    text: str, decode_budget: int = ROOM, whole_matches: bool = False
) -> Iterator[tuple[str, str | None, int, int, list[str]]]:
    """Yield the kind, decoded value, start, end and layers of each match in each layer, shallowest first."""
    seen, worklist = set(), deque([(text, None)])
    decode_budget += ROOM_PER_CHARACTER * len(text)
    while worklist:
        layer, origin = worklist.popleft()
        for kind, value, start, end in _find_plaintext_secrets(layer, whole_matches):
            yield kind, value, *_resolve_source_span(origin, start, end)
        for name, decode in DECODERS.items():
            for decoded, span_mapper in decode(layer, max(decode_budget, 0)):
                child_origin = _LayerOrigin(name, span_mapper, origin)
                start, end, decoders = _resolve_source_span(
                    child_origin, 0, len(decoded)
                )
                dedup_key = (
                    start,
                    end,
                    xxhash.xxh3_128_digest(decoded.encode(errors="surrogatepass")),
                )
                if not decoded or dedup_key in seen:
                    continue
                seen.add(dedup_key)
                decode_budget -= len(decoded) + _MIN_DECODE_STEP_COST * len(decoders)
                if decode_budget >= 0:
                    worklist.append((decoded, child_origin))
                else:
                    yield UNSCANNED, None, start, end, decoders


def find_secrets(
    text: str, decode_budget: int = ROOM, whole_matches: bool = False
) -> list[tuple[str, int, int, list[str]]]:
    """Return the kind, start, end and shortest decoder chain of every secret, sorted by start and kind."""
    layers_by_span = {}
    for kind, _, start, end, decoders in iter_secret_matches(
        text, decode_budget, whole_matches
    ):
        layers_by_span.setdefault((start, SECRET_KINDS.index(kind), end), decoders)
    return [
        (SECRET_KINDS[kind], start, end, decoders)
        for (start, kind, end), decoders in sorted(layers_by_span.items())
    ]


def scan_with_prefilter(
    scan_fn: Callable[[str], list], result_type: str, text: Column
) -> Column:
    """Apply ``scan_fn`` to a non-null text column. A single-pass regex prefilter skips most texts."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def scan(texts: pa.Array) -> pa.Array:
        prefilter_hits = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
        return pa.array(
            [
                scan_fn(text.as_py()) if hit else []
                for text, hit in zip(texts, prefilter_hits)
            ],
            arrow_type,
        )

    return scan(text)


def detect_secret_spans(
    text: Column, decode_budget: int = ROOM, whole_matches: bool = False
) -> Column:
    """Return the spans that ``find_secrets`` detects in a non-null text column."""
    return scan_with_prefilter(
        lambda value: find_secrets(value, decode_budget, whole_matches),
        _SPANS_SCHEMA,
        text,
    )


def with_secrets(
    docs: DataFrame, decode_budget: int = ROOM, whole_matches: bool = False
) -> DataFrame:
    """Add a ``secrets`` array of ``kind``, ``start``, ``end`` and ``layers``, sorted by start, kind and end.

    Offsets are in code points, and the end is exclusive. For an assignment, the span covers the value; with
    ``whole_matches`` it starts at the keyword. A plaintext secret has no layers; a secret in a compressed stream
    spans the whole stream. Spans of different kinds may overlap.

    Texts are scanned in full regardless of length. A text that expands past ``decode_budget`` characters plus 32
    times its length is treated as a decompression bomb: the remaining encoded content is reported as ``unscanned``,
    never as clean. Null and empty texts have no secrets, duplicate rows each get a result, and empty input gives
    empty output. An existing ``secrets`` column is replaced.
    """
    return unpack_columns(
        pack_columns(docs),
        docs.columns,
        {"secrets": detect_secret_spans(sanitize_text(), decode_budget, whole_matches)},
    )


def _redact_spans(text: str, spans: list[dict], marker: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] > cursor or not parts:
            parts += [text[cursor : span["start"]], marker]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def redact_secrets(
    docs: DataFrame, marker: str = REDACTION_MARKER, decode_budget: int = ROOM
) -> DataFrame:
    """Replace each merged ``with_secrets`` span with ``marker``. Null texts and texts without secrets are unchanged."""

    @arrow_udf("string")
    def redact(texts: pa.Array, secrets: pa.Array) -> pa.Array:
        pairs = zip(texts, secrets.to_pylist())
        return pa.array(
            [
                _redact_spans(text.as_py(), spans, marker) if spans else None
                for text, spans in pairs
            ],
            pa.string(),
        )

    redacted = redact(
        sanitize_text(), detect_secret_spans(sanitize_text(), decode_budget)
    )
    return unpack_columns(
        pack_columns(docs), docs.columns, {"text": coalesce(redacted, "text")}
    )
