"""Toxicity scoring with a lexicon that is learned from labels and fuzzy-matched to catch misspellings.

A word is a hit if the lexicon's automaton accepts it. Its strength depends on the term and the edit distance, or on
the word's own label counts if it was seen in training, which avoids false positives on ordinary words close to a term.
The context window then adjusts the strength: quoted or reported hits are down-weighted by a factor learned from the
labels, and hits that address someone are boosted.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    isnotnull,
    monotonically_increasing_id,
    xxhash64,
)

from matchform.llm.corpus import stage, sanitize_text
from matchform.llm.fuzzy_lexicon import MAX_EDITS, LexiconAutomaton
from matchform.operators.keyed import lookup_join
from matchform.runtime import create_small_df

MAX_LABELLED_ROWS = 50_000

# Number of candidate words collected to the driver per batch. Does not affect the resulting lexicon.
_SUSPECTS_PER_BATCH = 2_000

# A toxic text with this many lexicon terms is considered covered and is no longer evidence for its other words.
_MAX_EXPLANATION_TERMS = 3

# Prior for the fraction of a term's strength retained per edit, and the prior's weight as a pseudo-count.
_STRENGTH_PER_EDIT = 0.6
_PRIOR_WEIGHT = 3

# Default strength multipliers for words that are only mentioned. Used as priors when fitting on labels.
MENTION_WEIGHTS = {"reported": 0.3, "quoted": 0.15, "reported quotation": 0.045}

_WINDOW_WORDS = 4
_WORD_CACHE_SIZE = 500_000

# Runs of letters and digits, optionally joined by single symbols that may substitute for a letter.
_WORD = re.compile(r"[^\W_]+(?:[@$*!][^\W_]+)*")

# Maps each closing quotation mark to its possible opening marks.
_OPENING_QUOTES_BY_CLOSER = {
    '"': '"',
    "'": "'",
    "”": "“„",
    "“": "„",
    "»": "«",
    "«": "»",
    "’": "‘",
    "」": "「",
}
_OPENING_QUOTE_PATTERN = r"""(?<!\w)["'‘](?=\S)|[“„«「]|»(?=\w)"""
_CLOSING_QUOTE_PATTERN = r"""(?<=\S)["'’](?!\w)|[”“«»」]"""
_QUOTATION_MARK = re.compile(
    f"""(?=["'‘’“”„«»「」])(?=({_OPENING_QUOTE_PATTERN})?)(?=({_CLOSING_QUOTE_PATTERN})?)."""
)
_QUOTED_LINE = re.compile("^>.*", re.MULTILINE)

# Words that introduce reported speech or a mention, and words of direct address; English, German, French, Spanish.
_REPORTING_WORDS = frozenset(
    "said says wrote called calling quote quoted word words term slur insult "
    "sagte schrieb nannte wort begriff dit écrit traité mot terme dijo escribió llamó palabra término".split()
)
_SECOND_PERSON_WORDS = frozenset(
    "you your yourself du dich dir dein tu toi vous tú eres usted".split()
)


@dataclass(frozen=True)
class ToxicityModel:
    """Term strengths (0 to 1) by edit distance, strengths of known ``spellings``, and mention weights by context."""

    terms: Mapping[str, Sequence[float]]
    spellings: Mapping[str, float] = field(default_factory=dict)
    mention_weights: Mapping[str, float] = field(default_factory=MENTION_WEIGHTS.copy)


def build_lexicon_model(terms: Sequence[str], strength: float = 0.9) -> ToxicityModel:
    """Build a model from a fixed list of terms, for use without labels."""
    strengths_by_edits = [
        strength * _STRENGTH_PER_EDIT**edits for edits in range(MAX_EDITS + 1)
    ]
    return ToxicityModel({term.lower(): strengths_by_edits for term in terms})


def _sample_examples(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return a deduplicated sample with an ``example`` id, ``toxic`` flag, ``text`` and its distinct ``words``."""

    @arrow_udf("array<string>")
    def extract_distinct_words(texts: pa.Array) -> pa.Array:
        joined = pa.array(
            [" ".join(set(_WORD.findall(text.as_py().lower()))) for text in texts],
            pa.string(),
        )
        return pc.utf8_split_whitespace(joined)

    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    sample = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    examples = texts.select("toxic", "text").distinct()
    return examples.select(
        monotonically_increasing_id().alias("example"),
        "*",
        extract_distinct_words("text").alias("words"),
    )


def _select_terms(examples: DataFrame, word_counts: DataFrame) -> list[str]:
    """Greedily select candidate words, by descending confidence, that occur in at least two uncovered toxic texts.

    Without the coverage check, the rare words of every long toxic text would enter the lexicon. All candidates are
    processed in batches. A covered text stays covered, so words that can no longer qualify are pruned before each batch.
    """
    n_toxic = col("n_toxic")
    n_clean = col("n_clean")
    confidence = ((n_toxic - 1) / (n_toxic + n_clean + _PRIOR_WEIGHT)).alias("sureness")
    candidates = stage(
        word_counts.filter((n_toxic >= 2) & (n_toxic > 2 * n_clean)).select(
            "word", "n_toxic", confidence
        )
    )
    sort_order = desc("sureness"), "word"
    occurrences = examples.filter("toxic").select(
        "example", explode("words").alias("word")
    )
    occurrences = stage(
        lookup_join(occurrences, candidates, ["word"], ["example"], "n_toxic").filter(
            isnotnull("sureness")
        )
    )

    terms = []
    n_terms = Counter()
    remaining = occurrences
    while True:
        eligible = (
            remaining.groupBy("word", "sureness").count().filter(col("count") >= 2)
        )
        batch = remaining.join(
            broadcast(
                eligible.orderBy(*sort_order).limit(_SUSPECTS_PER_BATCH).select("word")
            ),
            "word",
        )
        postings = (
            batch.groupBy("word", "sureness")
            .agg(collect_list("example").alias("examples"))
            .orderBy(*sort_order)
            .toArrow()
        )
        for word, example_ids in zip(
            postings["word"].to_pylist(), postings["examples"]
        ):
            example_ids = example_ids.as_py()
            if (
                sum(
                    n_terms[example_id] < _MAX_EXPLANATION_TERMS
                    for example_id in example_ids
                )
                >= 2
            ):
                terms.append(word)
                n_terms.update(example_ids)
        if postings.num_rows < _SUSPECTS_PER_BATCH:
            return terms

        last_confidence = postings["sureness"][-1].as_py()
        last_word = postings["word"][-1].as_py()
        is_after_batch = (col("sureness") < last_confidence) | (
            (col("sureness") == last_confidence) & (col("word") > last_word)
        )
        covered_ids = [
            (example_id,)
            for example_id, term_count in n_terms.items()
            if term_count >= _MAX_EXPLANATION_TERMS
        ]
        covered_examples = create_small_df(
            examples.sparkSession, covered_ids, "example bigint"
        )
        remaining = occurrences.filter(is_after_batch).join(
            broadcast(covered_examples), "example", "anti"
        )


def _count_spelling_variants(
    terms: Sequence[str], word_counts: DataFrame
) -> dict[str, tuple[int, int]]:
    """Return the toxic and clean document counts for each term and each of its observed misspellings."""

    @arrow_udf("boolean")
    def matches_lexicon(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = LexiconAutomaton(terms)
        for words in batches:
            yield pa.array(
                [bool(automaton.match(word)) for word in words.to_pylist()], pa.bool_()
            )

    variants = (
        word_counts.filter(matches_lexicon("word"))
        .toArrow()
        .sort_by("word")
        .to_pydict()
    )
    return dict(zip(variants["word"], zip(variants["n_toxic"], variants["n_clean"])))


def _fit_term_strengths(
    terms: Sequence[str], spelling_counts: Mapping[str, tuple[int, int]]
) -> ToxicityModel:
    """Estimate each spelling's strength, shrunk towards the pooled estimate for its term and edit distance."""
    automaton = LexiconAutomaton(terms)
    # Weight spellings equally: the pooled estimate is used for unseen spellings, which resemble the rare ones.
    margins, n_spellings = np.zeros((2, len(terms), MAX_EDITS + 1))
    for word, (n_toxic, n_clean) in spelling_counts.items():
        for match in automaton.match(word):
            margins[match] += (n_toxic - n_clean) / (n_toxic + n_clean)
            n_spellings[match] += 1
    n_toxic, n_clean = (
        np.array([spelling_counts[term] for term in terms]).reshape(-1, 2).T
    )
    # Subtract one toxic text to offset selection bias: the terms were chosen from many words using these same counts.
    exact_strengths = (n_toxic - n_clean - 1) / (n_toxic + n_clean + _PRIOR_WEIGHT)
    priors = np.outer(exact_strengths, _STRENGTH_PER_EDIT ** np.arange(MAX_EDITS + 1))
    strengths = (
        (margins * exact_strengths[:, None] + _PRIOR_WEIGHT * priors)
        / (n_spellings + _PRIOR_WEIGHT)
    ).clip(0)
    strengths[:, 0] = exact_strengths

    def estimate_strength(word: str, n_toxic: int, n_clean: int) -> float:
        prior = float(max(strengths[match] for match in automaton.match(word)))
        return max(n_toxic * math.sqrt(prior) - n_clean + _PRIOR_WEIGHT * prior, 0) / (
            n_toxic + n_clean + _PRIOR_WEIGHT
        )

    spellings = {
        word: estimate_strength(word, *counts)
        for word, counts in spelling_counts.items()
    }
    return ToxicityModel(dict(zip(terms, strengths.tolist())), spellings)


def _fit_mention_weights(examples: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Fit each mention weight on single-context texts, as the smoothed ratio of toxic labels to unweighted scores."""
    unweighted_scores = with_toxicity(
        examples, replace(model, mention_weights=dict.fromkeys(MENTION_WEIGHTS, 1.0))
    )
    expected = F.sum(col("toxicity.score").cast("decimal(9, 8)")).cast("double")
    context_counts = (
        unweighted_scores.groupBy("toxicity.contexts")
        .agg(count_if("toxic"), expected)
        .collect()
    )
    weights = dict(MENTION_WEIGHTS)
    for contexts, n_toxic, n_expected in context_counts:
        if len(contexts) == 1 and (context := contexts[0]) in weights:
            weights[context] = min(
                (n_toxic + _PRIOR_WEIGHT * weights[context])
                / (n_expected + _PRIOR_WEIGHT),
                1.0,
            )
    return replace(model, mention_weights=weights)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_labelled_rows: int = MAX_LABELLED_ROWS
) -> ToxicityModel:
    """Learn a lexicon from the texts of at most ``max_labelled_rows`` of ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Sampling uses a hash of the id, so it is independent of row order. Labels with a null are dropped, and duplicate
    labels for an id resolve to the maximum. Without toxic examples the lexicon is empty. ``max_labelled_rows`` is
    the only size limit: the model stores every spelling of a term found in the sample.
    """
    examples = stage(_sample_examples(docs, labels, max_labelled_rows))
    words = examples.select("toxic", explode("words").alias("word")).filter(
        col("word") != ""
    )
    count_exprs = count_if("toxic").alias("n_toxic"), count_if(~col("toxic")).alias(
        "n_clean"
    )
    word_counts = stage(words.groupBy("word").agg(*count_exprs))
    terms = _select_terms(examples, word_counts)
    return _fit_mention_weights(
        examples,
        _fit_term_strengths(terms, _count_spelling_variants(terms, word_counts)),
    )


class _ToxicityScorer:
    """Per-task text scorer with a bounded cache of non-toxic words."""

    def __init__(self, model: ToxicityModel):
        self._spellings = model.spellings
        self._strengths = list(model.terms.values())
        self._mention_weights = model.mention_weights
        self._automaton = LexiconAutomaton(list(model.terms))
        self._harmless: set[str] = set()

    def _hits(self, words: Sequence[str]) -> dict[str, float]:
        if len(self._harmless) > _WORD_CACHE_SIZE:
            self._harmless.clear()
        hits = {}
        for word in set(words) - self._harmless:
            matches = self._automaton.match(word)
            if matches and (
                strength := self._spellings.get(
                    word,
                    max(
                        self._strengths[term_idx][edits] for term_idx, edits in matches
                    ),
                )
            ):
                hits[word] = strength
            else:
                self._harmless.add(word)
        return hits

    def _in_context(self, strength: float, context: str) -> float:
        return (
            1 - (1 - strength) ** 2
            if context == "addressed"
            else strength * self._mention_weights.get(context, 1)
        )

    def assess(self, text: str) -> dict:
        """Return the toxicity score (a noisy-OR of each spelling's maximum strength), matched words and contexts."""
        text = text.lower()
        words = _WORD.findall(text)
        hits = self._hits(words)
        max_strengths = dict.fromkeys(sorted(hits), 0.0)
        contexts = set()
        if hits:
            quote_starts, quote_ends = _find_quotation_spans(text)
            offsets = (
                [word.start() for word in _WORD.finditer(text)]
                if quote_starts
                else None
            )
            for i, word in enumerate(words):
                if word in hits:
                    quoted = bool(quote_starts) and bisect_right(
                        quote_starts, offsets[i]
                    ) > bisect_right(quote_ends, offsets[i])
                    contexts.add(context := _classify_context(words, i, quoted))
                    max_strengths[word] = max(
                        max_strengths[word], self._in_context(hits[word], context)
                    )
        score = 1.0 - math.prod(1 - strength for strength in max_strengths.values())
        return {
            "score": score,
            "words": list(max_strengths),
            "contexts": sorted(contexts),
        }


def _find_quotation_spans(text: str) -> tuple[list[int], list[int]]:
    """Return the sorted start offsets and sorted end offsets of quotations, pairing marks in one pass at any distance.

    Unclosed marks are ignored, so an unmatched quote cannot down-weight the rest of the text.
    """
    spans = [line.span() for line in _QUOTED_LINE.finditer(text)]
    open_offsets = {}
    for mark in _QUOTATION_MARK.finditer(text):
        opening_mark, closing_mark = mark.groups()
        opener = next(
            (
                opener
                for opener in _OPENING_QUOTES_BY_CLOSER.get(closing_mark, "")
                if opener in open_offsets
            ),
            None,
        )
        if opener:
            spans.append((open_offsets.pop(opener), mark.end()))
        elif opening_mark:
            open_offsets[opening_mark] = mark.start()
    return sorted(start for start, _ in spans), sorted(end for _, end in spans)


def _classify_context(words: Sequence[str], place: int, quoted: bool) -> str:
    before = words[max(place - _WINDOW_WORDS, 0) : place]
    after = words[place + 1 : place + 1 + _WINDOW_WORDS]
    reported = not _REPORTING_WORDS.isdisjoint(before)
    if quoted:
        return "reported quotation" if reported else "quoted"
    if not _SECOND_PERSON_WORDS.isdisjoint([*before, *after]):
        return "addressed"
    return "reported" if reported else "plain"


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` struct column with a ``score`` from 0 to 1, the matched ``words`` and their ``contexts``.

    The score depends only on the text, which is never truncated, so duplicate rows get the same score. Quotations
    may have any length and span lines. Null texts, empty texts and texts without a hit score 0. Empty input yields
    empty output. An existing ``toxicity`` column is replaced.
    """
    string_list_type = pa.list_(pa.string())
    arrow_type = pa.struct(
        [
            ("score", pa.float64()),
            ("words", string_list_type),
            ("contexts", string_list_type),
        ]
    )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("score double, words array<string>, contexts array<string>")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _ToxicityScorer(ToxicityModel(**broadcast_model.value))
        for texts in batches:
            yield pa.array([scorer.assess(text.as_py()) for text in texts], arrow_type)

    return docs.withColumn("toxicity", score_texts(sanitize_text()))
