"""Tests for toxicity scoring. The insults and their surrounding sentences are synthetic."""

import math
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from matchform.llm import toxicity
from matchform.llm.fuzzy_lexicon import LexiconAutomaton, get_max_edits
from matchform.llm.toxicity import fit_toxicity, build_lexicon_model, with_toxicity
from matchform.runtime import create_small_df
from tests.llm.support import (
    assert_colliding_columns_preserved,
    make_corpus,
    random_text,
    with_colliding_columns,
)
from tests.support import collect_dicts

LEXICON = build_lexicon_model(["idiot", "nincompoop", "oaf"])


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def score_texts(spark, texts, model=LEXICON):
    return [
        row["toxicity"]["score"]
        for row in collect_dicts(
            with_toxicity(make_corpus(spark, texts), model), "doc_id"
        )
    ]


def make_labels(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, toxic int")


@given(
    st.lists(st.text("abé", min_size=1, max_size=9), max_size=12, unique=True),
    st.lists(st.text("abéx", max_size=10)),
)
def test_automaton_matches_exactly_the_terms_within_max_edit_distance(terms, words):
    automaton = LexiconAutomaton(terms)
    for word in [*words, *terms, *(term[1:] + "a" for term in terms)]:
        distances = [(i, edit_distance(word, term)) for i, term in enumerate(terms)]
        assert automaton.match(word) == [
            (i, edits) for i, edits in distances if edits <= get_max_edits(terms[i])
        ]


def test_quotations_may_have_any_length_but_must_be_closed(spark):
    filler = random_text(3000, 1, "xyz")
    quoted = [
        f'"{filler} idiot"',
        f"«{filler}\n\nidiot\n{filler}»",
        f"„an 'x' idiot\n{filler}“",
        f"'it's {filler} idiot'",
    ]
    unquoted = [
        f'"{filler} idiot',
        f'"stray idiot "{filler}"',
        f'a 5" nail, idiot, and a 6" one',
    ]
    assert score_texts(spark, quoted + unquoted) == pytest.approx(
        [0.9 * 0.15] * 4 + [0.9] * 3
    )


def test_scores_match_brute_force(spark):
    vocabulary = [
        "idiot",
        "idi0t",
        "nincompop",
        "ninkompop",
        "oaf",
        "oak",
        "you",
        "said",
        *"abcdefghijkl",
    ]
    rng, texts, expected = random.Random(1), [], []
    for _ in range(300):
        parts = [
            (rng.choices(vocabulary, k=rng.randint(1, 6)), rng.random() < 0.3)
            for _ in range(4)
        ]
        texts.append(
            "\n".join(
                f'"{" ".join(part)}"' if quoted else " ".join(part)
                for part, quoted in parts
            )
        )
        words, max_scores = [word for part, _ in parts for word in part], {}
        for pos, (word, quoted) in enumerate(
            (word, quoted) for part, quoted in parts for word in part
        ):
            distances = [
                edit_distance(word, term)
                for term in LEXICON.terms
                if edit_distance(word, term) <= get_max_edits(term)
            ]
            score, left_context = (
                0.9 * 0.6 ** min(distances) if distances else 0
            ), words[max(pos - 4, 0) : pos]
            if "you" in left_context + words[pos + 1 : pos + 5] and not quoted:
                score = 1 - (1 - score) ** 2
            else:
                score *= (0.15 if quoted else 1) * (
                    0.3 if "said" in left_context else 1
                )
            max_scores[word] = max(max_scores.get(word, 0), score)
        expected.append(1 - math.prod(1 - score for score in max_scores.values()))
    assert score_texts(spark, texts) == pytest.approx(expected)


@pytest.mark.parametrize("quoting_is_toxic", [0, 1])
def test_quoted_mention_weight_is_learned_from_labels(spark, quoting_is_toxic):
    texts = [f"zorblat {doc_id}" for doc_id in range(60)] + [
        f'"zorblat" {doc_id}' for doc_id in range(60, 80)
    ]
    labels = [(doc_id, int(doc_id < 60 or quoting_is_toxic)) for doc_id in range(80)]
    weights = fit_toxicity(
        make_corpus(spark, texts), make_labels(spark, labels)
    ).mention_weights
    assert (
        weights["quoted"] > 0.9
        if quoting_is_toxic
        else weights["quoted"] < toxicity.MENTION_WEIGHTS["quoted"] / 2
    )
    assert weights["reported"] == toxicity.MENTION_WEIGHTS["reported"]


def test_model_retains_all_non_toxic_spellings_in_a_large_vocabulary(spark):
    variants = [
        f"zorbl{chr(0x4E00 + first)}{chr(0x4E00 + second)}"
        for first in range(460)
        for second in range(460)
    ]
    texts = [f"zorblat {doc_id}" for doc_id in range(20)] + [" ".join(variants)]
    model = fit_toxicity(
        make_corpus(spark, texts),
        make_labels(spark, [(doc_id, int(doc_id < 20)) for doc_id in range(21)]),
    )
    assert len(model.spellings) == len(variants) + 1 > 210_000
    assert score_texts(spark, [f"you {variants[-1]}"], model) == [0]


def test_learns_toxic_terms_without_flagging_similar_non_toxic_words(spark):
    texts = [
        f"{random_text(30, doc_id % 5)} {'zorblat' if doc_id % 4 == 0 else 'zorblit'} {doc_id}"
        for doc_id in range(60)
    ]
    model = fit_toxicity(
        make_corpus(spark, texts),
        make_labels(spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(60)]),
    )
    assert list(model.terms) == ["zorblat"]
    term_score, misspelling_score, non_toxic_score = score_texts(
        spark, ["zorblat", "you z0rblat", "zorblit"], model
    )
    assert term_score > 0.7 and misspelling_score > 0.2 and non_toxic_score == 0


def test_lexicon_is_independent_of_batch_size(spark, as_if_large, monkeypatch):
    texts = [
        " ".join(word[0] * 3 for word in random_text(6, seed, "abcdefghijéß").split())
        for seed in range(12)
    ]
    docs = make_corpus(spark, texts)
    labels = make_labels(spark, [(doc_id, 1) for doc_id in range(len(texts))])
    baseline_model = fit_toxicity(docs, labels)
    monkeypatch.setattr(toxicity, "_SUSPECTS_PER_BATCH", 2)
    assert (
        fit_toxicity(docs, labels) == baseline_model
        and 4 < len(baseline_model.terms) < 12
    )


def test_handles_edge_case_inputs(spark):
    docs = with_colliding_columns(
        make_corpus(
            spark,
            [(1, "oaf"), (1, "oaf"), (2, "an oaf"), (None, "oaf"), (3, None), (4, "")],
        )
    )
    labels = make_labels(
        spark, [(1, 1), (1, 0), (2, 1), (None, 0), (3, 1), (4, 1), (5, None)]
    )
    assert list(fit_toxicity(docs, labels).terms) == ["oaf"]
    assert fit_toxicity(docs, labels, max_labelled_rows=1).terms == {}
    scored = with_toxicity(
        with_toxicity(
            docs, fit_toxicity(make_corpus(spark, []), make_labels(spark, []))
        ),
        LEXICON,
    )
    assert sorted(
        row["toxicity"]["score"] for row in scored.collect()
    ) == pytest.approx([0, 0, 0.9, 0.9, 0.9, 0.9])
    assert_colliding_columns_preserved(scored)
    assert with_toxicity(make_corpus(spark, []), LEXICON).collect() == []
