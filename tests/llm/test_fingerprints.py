from itertools import combinations

import pytest

from matchform.llm import fingerprints
from matchform.llm.fingerprints import (
    count_triplet_buckets,
    digest,
    fingerprint,
    fingerprint_similarity,
    with_fingerprint,
)
from matchform.runtime import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    collect_by_id,
    make_corpus,
    random_text,
    with_colliding_columns,
)


def reference_counts(data):
    counts, padded = [0] * 256, data + bytes(4)
    for start in range(len(data)):
        for salt, (second, third) in enumerate(combinations(range(1, 5), 2), 1):
            value = int.from_bytes(
                [salt, padded[start], padded[start + second], padded[start + third]]
            )
            value = value * 0x9E3779B1 % 2**32
            counts[(value ^ value >> 15) * 0x85EBCA6B % 2**32 >> 24] += 1
    return counts


def compute_similarities(spark, pairs):
    df = create_small_df(spark, pairs, "one string, other string")
    return [
        row[0]
        for row in df.select(
            fingerprint_similarity(fingerprint("one"), fingerprint("other"))
        ).collect()
    ]


@pytest.mark.parametrize("text", [*EDGE_CASE_TEXTS[1:], random_text(300, 1)])
def test_digest_encodes_quartile_of_each_bucket_count(monkeypatch, text):
    monkeypatch.setattr(fingerprints, "_BLOCK_BYTES", 7)
    counts = reference_counts(text.encode())
    assert count_triplet_buckets(text.encode()).tolist() == counts
    quartiles = [sorted(counts)[rank] for rank in (63, 127, 191)]
    levels = "".join(
        str(sum(count > quartile for quartile in quartiles)) for count in counts
    )
    assert digest(text.encode())[6:] == f"{int(levels, 4):0128x}"


def reference_similarity(left, right):
    (*left_header, left_levels), (*right_header, right_levels) = (
        (*raw[:3], [byte >> shift & 3 for byte in raw[3:] for shift in (6, 4, 2, 0)])
        for raw in (bytes.fromhex(digest(text.encode())) for text in (left, right))
    )
    costs = [
        (0, 1, 2, 6)[abs(a - b)] for a, b in zip(left_levels, right_levels) if a or b
    ]
    length_diff, *ratio_diffs = (abs(a - b) for a, b in zip(left_header, right_header))
    return max(
        1
        - sum(costs) / max(len(costs), 1) * 15 / 26
        - 0.1 * length_diff / 4
        - 0.1 * sum(ratio_diffs) / 255,
        0,
    )


def test_similarity_matches_reference(spark):
    texts = [
        "",
        "short",
        random_text(50, 1),
        random_text(60, 1),
        random_text(400, 1),
        random_text(400, 2),
    ]
    pairs = list(combinations(texts, 2))
    assert compute_similarities(spark, pairs) == pytest.approx(
        [reference_similarity(*pair) for pair in pairs]
    )


def test_similarity_decreases_as_more_text_is_replaced(spark):
    text = random_text(400, 1)
    replacement = random_text(400, 2)
    scores = compute_similarities(
        spark,
        [
            (text, text[: len(text) - n] + replacement[:n])
            for n in (0, 30, 600, 1500, len(text))
        ],
    )
    assert scores == sorted(set(scores), reverse=True)
    assert scores[0] == 1 and scores[1] > 0.9 and scores[-1] < 0.4


def test_similarity_is_symmetric_bounded_and_distinguishes_short_texts(spark):
    pairs = [("cat", "dog"), *combinations([*EDGE_CASE_TEXTS, random_text(5000, 1)], 2)]
    scores = compute_similarities(spark, pairs)
    assert scores == compute_similarities(spark, [pair[::-1] for pair in pairs])
    assert (
        all(0 <= score <= 1 for score in scores) and scores[0] < 0.2 and scores[1] == 1
    )


def test_null_fingerprint_is_treated_as_empty_text(spark):
    df = create_small_df(spark, [(None, digest(b""))], "one string, other string")
    assert df.select(fingerprint_similarity("one", "other")).first()[0] == 1


def test_fingerprint_does_not_truncate_long_text(spark):
    prefix = random_text(200_000, 1)
    digests = collect_by_id(
        with_fingerprint(
            make_corpus(spark, [prefix + "ab" * 9000, prefix + "cd" * 9000])
        ),
        "fingerprint",
    )
    assert digests[0] != digests[1]


def test_handles_edge_case_inputs(spark):
    result = with_fingerprint(
        with_colliding_columns(make_corpus(spark, [(1, None), (1, None), (None, "")]))
    )
    assert [row["fingerprint"] for row in with_fingerprint(result).collect()] == [
        "0" * 134
    ] * 3
    assert_colliding_columns_preserved(result)
    assert with_fingerprint(make_corpus(spark, [])).isEmpty()
