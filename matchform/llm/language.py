"""Language identification with support for multilingual documents.

Based on Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents" (2014).
A document's byte trigrams are modelled as a mixture of languages. Expectation-maximisation (EM) estimates the
mixture weights, and another language is added only if it improves the likelihood by more than a penalty.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, get, isnotnull, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from matchform.llm.corpus import stage, sanitize_text

UNDETERMINED = "und"

# The model is broadcast. It takes 8 bytes per trigram bucket that a language uses, so at most 256 KB per language.
MAX_MODEL_BYTES = 1 << 30
_BYTES_PER_ENTRY = 8

# A task flushes its partial counts rather than buffer more than this many languages.
_MAX_LANGUAGES_IN_MEMORY = 128

_BUCKET_BITS = 15
_NUM_BUCKETS = 1 << _BUCKET_BITS
_NGRAM_SIZE = 3
_SMOOTHING = 0.05
_BLOCK_BYTES = 1 << 20

_EM_STEPS = 100
_EM_TOLERANCE = 0.005

# In nats. A second language slightly improves the fit of even a monolingual text, in proportion to its length.
_PENALTY_PER_TRIGRAM = 0.02

_ASCII_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_LANGUAGE_SHARES_SCHEMA = "array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Hashed trigram probabilities per language, stored as a smoothing floor plus a sparse excess for seen trigrams.

    The entries of bucket b span ``bounds[b]`` to ``bounds[b + 1]``. Each has a language index (``users``) and its
    probability above the floor (``excess``).
    """

    languages: tuple[str, ...]
    floors: np.ndarray
    bounds: np.ndarray
    users: np.ndarray
    excess: np.ndarray


def _extract_trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct trigram buckets of a text's lowercased words, and their counts."""
    data = np.frombuffer(
        f" {text.lower()} ".encode().translate(_ASCII_LETTERS_ONLY), np.uint8
    )
    is_space = data == ord(" ")
    data = data[np.append(True, ~(is_space[1:] & is_space[:-1]))]
    buckets = np.empty(max(len(data) - _NGRAM_SIZE + 1, 0), np.uint32)
    for start in range(0, len(buckets), _BLOCK_BYTES):
        block = data[start : start + _BLOCK_BYTES + _NGRAM_SIZE - 1].astype(np.uint32)
        packed = block[:-2] << 16 | block[1:-1] << 8 | block[2:]
        buckets[start : start + _BLOCK_BYTES] = (
            packed * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS
        )
    return np.unique(buckets, return_counts=True)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count trigrams per language within one partition."""
    totals: dict[str, np.ndarray] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while totals:
            lang, counts = totals.popitem()
            seen = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(seen)),
                    "bucket": seen,
                    "count": counts[seen],
                }
            )

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            if lang not in totals:
                if len(totals) == _MAX_LANGUAGES_IN_MEMORY:
                    yield from flush()
                totals[lang] = np.zeros(_NUM_BUCKETS, np.int64)
            buckets, counts = _extract_trigrams(text.as_py())
            totals[lang][buckets] += counts
    yield from flush()


def fit_language_model(
    labelled_docs: DataFrame, max_model_bytes: int = MAX_MODEL_BYTES
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns. Rows with a null language or no words are ignored.

    Any number of languages is supported, including zero. The model size is computed on the executors first, and a
    ``MemoryError`` is raised before collecting to the driver if it would exceed ``max_model_bytes``.
    """
    examples = labelled_docs.where(isnotnull("lang")).select(
        "lang", sanitize_text().alias("text")
    )
    partial_counts = examples.mapInArrow(
        _count_trigrams, "lang string, bucket bigint, count bigint"
    )
    totals = stage(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
    )
    if (size := _BYTES_PER_ENTRY * totals.count()) > max_model_bytes:
        raise MemoryError(
            f"The model would take {size} bytes. Check the column lang, or raise max_model_bytes."
        )

    entries = totals.toArrow().sort_by([("bucket", "ascending"), ("lang", "ascending")])
    languages = pc.unique(entries["lang"]).sort()
    lang_indices = pc.index_in(entries["lang"], languages).to_numpy()
    counts = entries["count"].to_numpy()
    smoothed_totals = np.bincount(lang_indices, counts) + _SMOOTHING * _NUM_BUCKETS
    bounds = np.searchsorted(entries["bucket"].to_numpy(), np.arange(_NUM_BUCKETS + 1))
    excess = (counts / smoothed_totals[lang_indices]).astype(np.float32)
    return LanguageModel(
        tuple(languages.to_pylist()),
        _SMOOTHING / smoothed_totals,
        bounds,
        lang_indices,
        excess,
    )


def _run_em(
    compute_updates: Callable[[np.ndarray], np.ndarray], initial_shares: np.ndarray
) -> np.ndarray:
    """Estimate maximum-likelihood mixture weights, given a function returning one EM step's multiplicative updates."""
    shares = initial_shares / initial_shares.sum()
    for _ in range(_EM_STEPS):
        prev_shares = shares
        shares = shares * compute_updates(shares)
        if np.abs(shares - prev_shares).max() < _EM_TOLERANCE:
            break
    return shares


class _TrigramLikelihoods:
    """The model entries for the trigrams of one text. The last mixture component is the uniform background."""

    def __init__(self, text: str, model: LanguageModel):
        buckets, counts = _extract_trigrams(text)
        self.size = counts.sum()
        self._frequencies = counts / counts.sum()
        self._floors = np.append(model.floors, 1 / _NUM_BUCKETS)
        ends = model.bounds[buckets + 1]
        n_entries = ends - model.bounds[buckets]
        self._trigram = np.repeat(np.arange(len(buckets)), n_entries)
        entries = (
            np.arange(len(self._trigram)) + (ends - np.cumsum(n_entries))[self._trigram]
        )
        self._user = model.users[entries].astype(np.intp)
        self._excess = model.excess[entries].astype(np.float64)

    def shares_of_all(self) -> np.ndarray:
        """Estimate mixture weights over all languages. Cost scales with the entries, not languages times trigrams."""

        def compute_updates(shares: np.ndarray) -> np.ndarray:
            weighted_excess = np.bincount(
                self._trigram, shares[self._user] * self._excess, len(self._frequencies)
            )
            ratios = self._frequencies / (shares @ self._floors + weighted_excess)
            above_floor = np.bincount(
                self._user, ratios[self._trigram] * self._excess, len(shares)
            )
            return self._floors * ratios.sum() + above_floor

        return _run_em(compute_updates, np.ones(len(self._floors)))

    def likelihoods(self, component: int) -> np.ndarray:
        mask = self._user == component
        return self._floors[component] + np.bincount(
            self._trigram[mask], self._excess[mask], len(self._frequencies)
        )

    def fit(
        self, likelihoods: np.ndarray, initial_shares: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return the mixture weights for a subset of components, and the resulting mean log-likelihood per trigram."""
        shares = _run_em(
            lambda shares: likelihoods @ (self._frequencies / (shares @ likelihoods)),
            initial_shares,
        )
        return shares, float(self._frequencies @ np.log(shares @ likelihoods))


def _estimate_language_mixture(
    text: str, model: LanguageModel
) -> list[tuple[str, float]]:
    """Return a text's languages and their shares, in descending order of share."""
    if not model.languages or not any(map(str.isalpha, text)):
        return []
    trigrams = _TrigramLikelihoods(text, model)
    background = len(model.languages)
    all_shares = trigrams.shares_of_all()

    # Bayesian information criterion (BIC) penalty, scaled because each byte appears in three trigrams.
    penalty = (
        _NGRAM_SIZE * math.log(trigrams.size + 1) / (2 * trigrams.size)
        + _PENALTY_PER_TRIGRAM
    )
    selected, likelihoods, shares, best_loglik = (
        [background],
        [trigrams.likelihoods(background)],
        np.ones(1),
        -math.inf,
    )
    for language in np.argsort(-all_shares[:-1], kind="stable").tolist():
        likelihoods.append(trigrams.likelihoods(language))
        trial_shares, trial_loglik = trigrams.fit(
            np.array(likelihoods), all_shares[[*selected, language]] + _EM_TOLERANCE
        )
        if trial_loglik - penalty <= best_loglik:
            break
        selected, shares, best_loglik = (
            [*selected, language],
            trial_shares,
            trial_loglik,
        )
    names = [model.languages[language] for language in selected[1:]]
    return sorted(
        zip(names, np.minimum(shares[1:], 1.0).tolist()), key=lambda entry: -entry[1]
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``languages`` with their shares, the top language as ``lang_pred``, and its share as ``score``.

    A uniform background component absorbs the share no language explains, so text in an unknown script scores near 0.
    Predictions use only the full ``text``, and ties are broken by language name. A null text, a text without
    letters, or a model without languages gives ``und`` and 0. Existing columns with those three names are replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    arrow_type = to_arrow_type(DataType.fromDDL(_LANGUAGE_SHARES_SCHEMA))

    @arrow_udf(_LANGUAGE_SHARES_SCHEMA)
    def detect_languages(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(**broadcast_model.value)
        return pa.array(
            [_estimate_language_mixture(text.as_py(), local_model) for text in texts],
            arrow_type,
        )

    # Mark the UDF as nondeterministic so the optimiser does not repeat inference when pushing down a filter on it.
    predictions = docs.withColumn(
        "languages", detect_languages.asNondeterministic()(sanitize_text())
    )
    top_lang = get("languages", 0)
    return predictions.withColumns(
        {
            "lang_pred": coalesce(top_lang["lang"], lit(UNDETERMINED)),
            "score": coalesce(top_lang["share"], lit(0.0)),
        }
    )
