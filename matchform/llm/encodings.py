"""Decoders for encoded content embedded in text. Each decoder removes one layer of encoding.

A decoder yields every segment it can decode, along with a function that maps a span of the decoded segment back to
its source span. Bytes are represented as the characters U+0000 to U+00FF, so every layer can operate on ``str``.
"""

from __future__ import annotations

import binascii
import bz2
import html
import lzma
import re
import struct
import sys
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import partial

import zstandard

SpanMapper = Callable[[int, int], tuple[int, int]]
DecodedSegments = Iterator[tuple[str, SpanMapper]]

_PERCENT_ESCAPE_PATTERN = r"%[0-9A-Fa-f]{2}"

# JSON, source code and HTML escapes; invisible, full-width and styled characters; and their UTF-8 byte sequences.
_UNICODE_ESCAPE_PATTERN = (
    r"""[\\%]u[0-9A-Fa-f]{4}|\\U000[0-9A-Fa-f]{5}|\\x[0-9A-Fa-f]{2}|\\[\\/"'nr]"""
    r"|&(?:#[0-9]{1,7}|#[Xx][0-9A-Fa-f]{1,6}|amp|quot|apos|equals|colon|nbsp);"
    "|[\xa0\xad\u2000-\u200f\u2060\u3000\ufeff\uff01-\uff5e\U0001d400-\U0001d7ff]"
    "|\xc2[\xa0\xad]|(?:\xe2[\x80\x81]|\xef[\xbb-\xbd]|\xf0\x9d[\x90-\x9f])[\x80-\xbf]"
)

# Covers the standard and URL-safe alphabets. The shortest secret is 16 bytes, which encodes to 22 characters.
_BASE64_CHARACTER = "[A-Za-z0-9+/_-]"
_BASE64_START = f"{_BASE64_CHARACTER}{{22}}"


class _ZstandardStream:
    """Adapts Zstandard to the standard library's decompressor interface. One chunk expands to at most about 8 MB."""

    def __init__(self):
        self._stream = zstandard.ZstdDecompressor().decompressobj()
        self.eof, self.unused_data = False, b""

    def decompress(self, data: bytes, max_length: int) -> bytes:
        decompressed = self._stream.decompress(data)
        self.eof, self.unused_data = self._stream.eof, self._stream.unused_data
        return decompressed[:max_length]


_raw_deflate_decompressor = partial(zlib.decompressobj, -15)

# Local file header of a deflated ZIP entry. It ends with the lengths of the two fields that precede the data.
_ZIP_HEADER_PATTERN = r"PK\x03\x04[\x00-\xff]{4}\x08\x00[\x00-\xff]{20}"

# Magic bytes of gzip, zlib, bzip2, xz and Zstandard streams, and of entries in ZIP archives or office documents.
_DECOMPRESSORS_BY_MAGIC = {
    "\x1f\x8b\x08": partial(zlib.decompressobj, 31),
    "x[\x01^\x9c\xda]": zlib.decompressobj,
    "BZh[1-9]1AY&SY": bz2.BZ2Decompressor,
    "\xfd7zXZ": partial(lzma.LZMADecompressor, memlimit=1 << 28),
    "[(]\xb5/\xfd": _ZstandardStream,
    _ZIP_HEADER_PATTERN: _raw_deflate_decompressor,
}

# Prefilter that matches any text with decodable content. It does not require a backtracking regex engine.
ANY_ENCODING_PATTERN = "|".join(
    [
        _PERCENT_ESCAPE_PATTERN,
        _UNICODE_ESCAPE_PATTERN,
        r"\x00",
        _BASE64_START,
        *_DECOMPRESSORS_BY_MAGIC,
    ]
)

_URL_ESCAPE = re.compile(_PERCENT_ESCAPE_PATTERN)
_FORM_ESCAPE = re.compile(rf"{_PERCENT_ESCAPE_PATTERN}|\+")
_UNICODE_ESCAPE = re.compile(_UNICODE_ESCAPE_PATTERN)
_WIDE_RUN = re.compile(r"[^\x00](\x00|\x00{3})[^\x00](?:\1.){14,}+", re.DOTALL)
_BASE64_RUN = re.compile(
    f"{_BASE64_START}{_BASE64_CHARACTER}*+(?:(?<={_BASE64_START})\r?\n{_BASE64_CHARACTER}++)*+"
)
_LINE_BREAK = re.compile(r"\r?\n")
_STREAM_MAGIC = re.compile("|".join(f"({magic})" for magic in _DECOMPRESSORS_BY_MAGIC))
_URLSAFE_TO_STANDARD_BASE64 = str.maketrans("-_", "+/")
_DECOMPRESS_CHUNK_SIZE = 256

# Data that only resembles the start of a deflate stream fails long before producing this many bytes.
_DEFLATE_DETECTION_BYTES = 1 << 16


def _replace_escapes(
    text: str, escape: re.Pattern, unescape: Callable[[str], str], offset: int = 0
) -> tuple[str, SpanMapper]:
    """Replace each ``escape`` match in a text starting at ``offset``. A replacement maps back to its whole match."""
    decoded_starts, edits = [0], [(0, offset, offset)]

    def replace_match(match: re.Match) -> str:
        value, (prev_decoded_end, _, prev_source_end) = unescape(match[0]), edits[-1]
        decoded_starts.append(
            prev_decoded_end + offset + match.start() - prev_source_end
        )
        edits.append(
            (
                decoded_starts[-1] + len(value),
                offset + match.start(),
                offset + match.end(),
            )
        )
        return value

    def get_source_span(pos: int) -> tuple[int, int]:
        decoded_end, start, end = edits[bisect_right(decoded_starts, pos) - 1]
        return (
            (start, end)
            if pos < decoded_end
            else (end + pos - decoded_end, end + pos - decoded_end + 1)
        )

    return escape.sub(replace_match, text), lambda start, end: (
        get_source_span(start)[0],
        get_source_span(end - 1)[1],
    )


def _iter_escaped_lines(escape: re.Pattern, text: str) -> Iterator[tuple[str, int]]:
    """Yield each full line with an escape, and its offset. A secret may be partly escaped but never spans lines."""
    end = 0
    while match := escape.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.end()) % (len(text) + 1)
        yield text[start:end], start


def _decode_url(text: str, room: int) -> DecodedSegments:
    """Decode percent-encoding. ``+`` is literal in paths but a space in forms, so such lines are decoded both ways."""

    def unescape(escape: str) -> str:
        return " " if escape == "+" else chr(int(escape[1:], 16))

    for line, offset in _iter_escaped_lines(_URL_ESCAPE, text):
        yield _replace_escapes(line, _URL_ESCAPE, unescape, offset)
        if "+" in line:
            yield _replace_escapes(line, _FORM_ESCAPE, unescape, offset)


def _decode_unicode_escape(escape: str) -> str:
    if escape[:2] == "&#":
        return chr(
            min(
                int(escape[3:-1], 16) if escape[2] in "Xx" else int(escape[2:-1]),
                sys.maxunicode,
            )
        )
    if escape[0] == "&":
        return html.unescape(escape)
    if escape[0] in "\\%":
        return (
            chr(int(escape[2:], 16))
            if escape[2:]
            else {"n": "\n", "r": "\r"}.get(escape[1], escape[1])
        )
    if len(escape) > 1:
        return escape.encode("latin-1").decode()
    return (
        ""
        if unicodedata.category(escape) == "Cf"
        else unicodedata.normalize("NFKC", escape)
    )


def _decode_unicode(text: str, room: int) -> DecodedSegments:
    for line, offset in _iter_escaped_lines(_UNICODE_ESCAPE, text):
        yield _replace_escapes(line, _UNICODE_ESCAPE, _decode_unicode_escape, offset)


def _decode_wide_chars(text: str, room: int) -> DecodedSegments:
    """Decode UTF-16 and UTF-32, as used on Windows. In either byte order, null bytes separate a secret's characters."""

    def map_span(offset: int, width: int, start: int, end: int) -> tuple[int, int]:
        return offset + width * start, offset + width * (end - 1) + 1

    if "\x00" in text:
        for run in _WIDE_RUN.finditer(text):
            width = len(run[1]) + 1
            yield run[0][::width], partial(map_span, run.start(), width)


def _decode_base64(text: str, room: int) -> DecodedSegments:
    """Decode Base64 runs at all four alignments, since a word or path may precede the payload within a run."""

    def map_span(
        to_source_span: SpanMapper, alignment: int, start: int, end: int
    ) -> tuple[int, int]:
        return to_source_span(
            alignment + 4 * start // 3, alignment + (4 * end + 2) // 3
        )

    for run in _BASE64_RUN.finditer(text):
        joined, to_source_span = _replace_escapes(
            run[0].translate(_URLSAFE_TO_STANDARD_BASE64),
            _LINE_BREAK,
            lambda _: "",
            run.start(),
        )
        for alignment in range(4):
            payload = joined[
                alignment : len(joined) - ((len(joined) - alignment) % 4 == 1)
            ]
            yield binascii.a2b_base64(f"{payload}==").decode("latin-1"), partial(
                map_span, to_source_span, alignment
            )


def _decompress_stream(
    decompressor, text: str, start: int, room: int
) -> tuple[str, int]:
    """Decompress from ``start`` until EOF, an error or the ``room`` size limit. Return the output and end offset."""
    output, end = bytearray(), start
    with suppress(zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
        while end < len(text) and not decompressor.eof and len(output) <= room:
            chunk = text[end : end + _DECOMPRESS_CHUNK_SIZE].encode(
                "latin-1", "replace"
            )
            output += decompressor.decompress(chunk, room + 1 - len(output))
            end += len(chunk) - len(decompressor.unused_data)
    return output.decode("latin-1"), end


def _decode_compressed(text: str, room: int) -> DecodedSegments:
    """Decompress each stream until its output exceeds ``room``. Truncated or corrupt streams yield partial output."""
    search_pos = 0
    while match := _STREAM_MAGIC.search(text, search_pos):
        magic = list(_DECOMPRESSORS_BY_MAGIC)[match.lastindex - 1]
        start = match.start()
        if magic == _ZIP_HEADER_PATTERN:
            start = match.end() + sum(
                struct.unpack("<HH", match[0][-4:].encode("latin-1"))
            )
        decompressor = _DECOMPRESSORS_BY_MAGIC[magic]()
        output, end = _decompress_stream(decompressor, text, start, room)
        source_span = match.start(), (
            len(text) if len(output) > room and not decompressor.eof else end
        )
        if output:
            yield output, lambda *_, source_span=source_span: source_span
        search_pos = (
            source_span[1]
            if decompressor.eof or len(output) > room
            else match.start() + 1
        )


def _decode_raw_deflate(text: str, room: int) -> DecodedSegments:
    """Decompress raw deflate data, as used in SSO links. It has no magic bytes, so it must span the entire input."""
    decompressor = _raw_deflate_decompressor()
    output, end = _decompress_stream(
        decompressor, text, 0, room + _DEFLATE_DETECTION_BYTES
    )
    if (decompressor.eof and end == len(text)) or len(
        output
    ) > room + _DEFLATE_DETECTION_BYTES:
        yield output, lambda *_, size=len(text): (0, size)


# Each decoder takes a text and ``room``, an output limit in characters beyond which it may truncate a segment.
DECODERS = {
    "url": _decode_url,
    "unicode": _decode_unicode,
    "wide": _decode_wide_chars,
    "base64": _decode_base64,
    "compressed": _decode_compressed,
    "deflate": _decode_raw_deflate,
}
