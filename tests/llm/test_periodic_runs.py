import hashlib
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from matchform.llm import periodic_runs
from matchform.llm.periodic_runs import (
    find_runs,
    find_candidate_segments,
    with_periodic_runs,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    collect_by_id,
    make_corpus,
    random_text,
    with_colliding_columns,
)


def brute_force_runs(words, min_length=24, min_repeats=3):
    words = np.unique(np.array(words, object), return_inverse=True)[1]
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        breaks = np.array(
            [
                -1,
                *np.flatnonzero(words[period:] != words[:-period]),
                len(words) - period,
            ]
        )
        for i in np.flatnonzero(
            np.diff(breaks) - 1 + period >= max(min_length, min_repeats * period)
        ):
            run = words[breaks[i] + 1 : breaks[i + 1] + period]
            if not any((run[lag:] == run[:-lag]).all() for lag in range(1, period)):
                runs.append((int(breaks[i]) + 1, len(run), period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def expected_digest(doc_id, text):
    words = (text or "").encode().split()
    runs = brute_force_runs(words)
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    top_run = min(
        runs,
        key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]),
        default=(None,) * 3,
    )
    return {
        "doc_id": doc_id,
        "n_runs": len(runs),
        **dict(zip(("start", "length", "period"), top_run)),
        "exponent_milli": 1000 * top_run[1] // top_run[2] if runs else None,
        "runs_sha256": hashlib.sha256(
            b"".join(b"%d,%d,%d\n" % run for run in runs)
        ).hexdigest(),
        "collapsed_sha256": hashlib.sha256(
            b" ".join(w for pos, w in enumerate(words) if pos not in dropped)
        ).hexdigest(),
    }


def repeats_of(parts):
    return st.lists(st.tuples(parts, st.integers(1, 7)), min_size=1, max_size=3).map(
        lambda segments: [
            word for part, repeats in segments for word in part * repeats
        ][:600]
    )


REPETITIVE_WORDS = st.recursive(
    st.lists(st.integers(0, 9), min_size=1, max_size=5), repeats_of, max_leaves=8
)


@given(REPETITIVE_WORDS, st.sampled_from([1, 6, 24]), st.sampled_from([3, 4]))
@settings(max_examples=400, deadline=None)
def test_runs_match_brute_force(words, min_length, min_repeats):
    assert find_runs(words, min_length, min_repeats) == brute_force_runs(
        words, min_length, min_repeats
    )


@given(st.lists(st.integers(0, 14), max_size=80), st.sampled_from([1, 5, 24]))
@settings(max_examples=300, deadline=None)
def test_candidate_segments_match_recursive_reference(words, min_length):
    def split(start, end):
        counts = Counter(words[start:end])
        rare_pos = next(
            (pos for pos in range(start, end) if counts[words[pos]] < 3), None
        )
        return (
            [(start, end)] * (end - start >= min_length)
            if rare_pos is None
            else split(start, rare_pos) + split(rare_pos + 1, end)
        )

    assert sorted(find_candidate_segments(words, min_length, 3)) == split(0, len(words))


def test_handles_self_similar_sequences_with_hash_collisions_or_many_runs():
    thue_morse = [i.bit_count() % 2 for i in range(8192)]
    fibonacci = "a"
    for _ in range(16):
        fibonacci = fibonacci.translate({97: "ab", 98: "a"})
    assert find_runs(thue_morse) == []
    assert find_runs(list(fibonacci)) == brute_force_runs(list(fibonacci)) != []


def test_long_worst_case_inputs_run_in_subquadratic_time():
    size = 600_000
    passage = random_text(200_000, 1).split()
    assert find_runs(["a"] * size) == [(0, size, 1)]
    assert find_runs(passage * 3) == [(0, size, 200_000)]
    assert (
        find_runs([start + step for start in range(size // 3) for step in range(3)])
        == []
    )
    assert find_runs(random.Random(1).choices(range(50), k=size)) == []


def test_segment_with_many_periods_compares_only_candidate_blocks(monkeypatch):
    rng = random.Random(1)
    comparison_counts = []
    original_stretches = periodic_runs._stretches

    def spy_stretches(ids, lag, blocks):
        comparison_counts.append(lag * len(blocks))
        return original_stretches(ids, lag, blocks)

    monkeypatch.setattr(periodic_runs, "_stretches", spy_stretches)
    words = [
        word for period in range(8, 70) for word in rng.choices(range(50), k=period) * 3
    ]
    runs = find_runs(words)
    assert runs == brute_force_runs(words) and [
        period for _, _, period in runs
    ] == list(range(8, 70))
    assert sum(comparison_counts) < len(words)


@given(REPETITIVE_WORDS, st.sampled_from([0, 1, 1 << 32]))
@settings(max_examples=200, deadline=None)
def test_hash_collisions_do_not_affect_runs(words, weak_hash_base):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(periodic_runs, "_HASH_BASE", np.uint64(weak_hash_base))
        assert find_runs(words, 6) == brute_force_runs(words, 6)


def test_collapsing_preserves_first_period_and_surrounding_whitespace(spark):
    texts = [
        "Title\n\n" + "é  b\tc " * 9 + "é\n\nend ",
        "go " * 23,
        "x " + ("a " * 24 + "b ") * 3,
    ]
    result = with_periodic_runs(make_corpus(spark, texts))
    assert collect_by_id(result, "collapsed") == {
        0: "Title\n\né  b\tc\n\nend ",
        1: texts[1],
        2: "x a b ",
    }
    assert [tuple(run.values()) for run in collect_by_id(result, "runs")[2]] == [
        (1, 24, 1),
        (1, 75, 25),
        (26, 24, 1),
        (51, 24, 1),
    ]


def test_handles_edge_case_inputs(spark):
    long_text = f"{random_text(300_000, 1)} {'ha\xa0ha ' * 30}"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "a " * 30),
        (50, "a " * 30),
        (None, long_text),
    ]
    result = with_periodic_runs(
        with_colliding_columns(make_corpus(spark, rows)).withColumn("runs", lit(1))
    )
    assert_colliding_columns_preserved(result)
    assert result.count() == len(rows)
    assert collect_by_id(result, "collapsed") == {
        **dict(enumerate(EDGE_CASE_TEXTS)),
        50: "a ",
        None: long_text[: -6 * 29],
    }
    assert collect_by_id(result, "runs")[None] == [
        {"start": 300_000, "length": 30, "period": 1}
    ]
    assert with_periodic_runs(make_corpus(spark, [])).collect() == []
    with pytest.raises(ValueError):
        with_periodic_runs(make_corpus(spark, []), min_repeats=2)
