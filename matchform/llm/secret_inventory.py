"""Inventory the credentials leaked in a corpus and their document counts, so that each can be revoked once.

A secret is identified by a keyed digest of its decoded value. The digest is independent of the encoding and lets
the owner look the secret up, while the value itself is never shuffled or stored.
"""

from __future__ import annotations

import hmac

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, inline, size, struct

from matchform.llm.corpus import sanitize_text
from matchform.llm.secret_scan import ROOM, scan_with_prefilter, iter_secret_matches

_SECRETS_SCHEMA = "array<struct<kind: string, digest: string, layers: array<string>>>"


def secret_digest(value: str, key: bytes = b"") -> str:
    """Return the hex HMAC-SHA256 of a value. Without a private ``key``, weak passwords can be brute-forced."""
    return hmac.digest(key, value.encode(), "sha256").hex()


def build_secret_inventory(
    docs: DataFrame, key: bytes = b"", decode_budget: int = ROOM
) -> DataFrame:
    """Return one row per distinct ``kind`` and ``digest`` of the secrets that ``with_secrets`` detects.

    ``n_documents`` counts the rows containing the secret, including duplicate rows, and ``n_hidden`` counts those
    where it only appears encoded. ``first_doc_id`` is the minimum non-null id of the rows containing it. ``layers``
    is its shortest decoder chain, with ties broken by name. Texts that could not be fully decoded are counted in a
    single row of kind ``unscanned`` with a null digest.

    Texts are scanned in full regardless of length. Null and empty texts contribute nothing, other columns are
    ignored, and empty input gives empty output. Partial aggregation keeps very common secrets from causing skew.
    """

    def find_distinct_secrets(text: str) -> list[tuple[str, str | None, list[str]]]:
        layers_by_secret = {}
        for kind, value, _, _, layers in iter_secret_matches(text, decode_budget):
            layers_by_secret.setdefault(
                (kind, value and secret_digest(value, key)), layers
            )
        return [(*secret, layers) for secret, layers in layers_by_secret.items()]

    secrets = docs.select(
        "doc_id",
        inline(
            scan_with_prefilter(find_distinct_secrets, _SECRETS_SCHEMA, sanitize_text())
        ),
    )
    return secrets.groupBy("kind", "digest").agg(
        count("*").alias("n_documents"),
        count_if(size("layers") > 0).alias("n_hidden"),
        F.min("doc_id").alias("first_doc_id"),
        F.min(struct(size("layers"), "layers"))["layers"].alias("layers"),
    )
