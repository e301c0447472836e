import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import lit

from matchform.llm import windows
from matchform.llm.decontamination import drop_contaminated, with_leaks
from matchform.runtime import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    collect_by_id,
    make_corpus,
    random_text,
    with_colliding_columns,
)
from tests.support import collect_tuples, capture_write_plans


def make_benchmark(spark, texts):
    return make_corpus(spark, texts).withColumnRenamed("doc_id", "item_id")


def leaked_pairs(result):
    return {
        (doc_id, leak["item_id"])
        for doc_id, leaks in collect_by_id(result, "leaks").items()
        for leak in leaks
    }


def shingles(text):
    words = re.findall(r"[^\W_]+", text.casefold())
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def brute_force_leaks(texts, items, threshold):
    texts, items = list(map(shingles, texts)), list(map(shingles, items))
    item_frequency = Counter(shingle for item in items for shingle in item)

    def sum_weights(shingle_set):
        return sum(1 / item_frequency[shingle] for shingle in shingle_set)

    return {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if round(sum_weights(item & text) / sum_weights(item), 12) >= threshold
    }


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def test_window_fingerprints_match_reference_simhash(spark):
    words = random_text(300, 1).split()
    sizes = [size for size in windows.WINDOW_SIZES if 4 < size < 300]
    hashes = [xxhash.xxh64_intdigest(word.encode(), 42) for word in words]
    for pos, word in enumerate(words[:-1]):
        if len(word) <= 3:
            hashes[pos] = xxhash.xxh64_intdigest(words[pos + 1].encode(), hashes[pos])

    def simhash(values):
        return to_signed_int64(
            sum(
                1 << bit
                for bit in range(64)
                if 2 * sum(value >> bit & 1 for value in values) > len(values)
            )
        )

    df = create_small_df(spark, [(words,)], "words array<string>")
    reference = [
        (size, start, simhash(hashes[start : start + size]))
        for size in sizes
        for start in range(301 - size)
    ]
    for strided in (False, True):
        actual = windows.compute_window_fingerprints(
            df.withColumn("sizes", lit(sizes)), [], sizes, strided
        )
        expected = [
            window
            for window in reference
            if not strided or window[1] % (window[0] // 8 + 1) == 0
        ]
        assert collect_tuples(actual, "size", "start", "fingerprint") == expected


@pytest.mark.parametrize("radius", [0, 3, 4, 7, 13])
def test_fingerprints_within_hamming_radius_share_a_join_key(spark, radius):
    rng = random.Random(radius)
    values = [rng.getrandbits(64) for _ in range(400)]
    perturbed = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), radius))
        for value in values
    ]

    def make_fingerprint_df(fingerprints):
        rows = [
            (pair_id, 5, to_signed_int64(value))
            for pair_id, value in enumerate(fingerprints)
        ]
        return create_small_df(spark, rows, "pair int, size int, fingerprint bigint")

    index = windows.with_block_key(make_fingerprint_df(values), radius)
    assert (
        index.join(
            windows.with_probe_key(make_fingerprint_df(perturbed), index, radius),
            ["pair", "key"],
        )
        .select("pair")
        .distinct()
        .count()
        == 400
    )


@pytest.mark.parametrize("index_rows", [100, 100_000])
def test_detects_items_regardless_of_length_position_and_case(
    spark, as_if_large, index_rows
):
    items = [random_text(size, size) for size in [*range(5, 85), 158, 159, 300, 700]]
    texts = [
        f"{random_text(n % 11, n + 500)} {item.upper().replace(' ', ',  ')}\n{random_text(n % 3, n + 1000)}"
        for n, item in enumerate(items)
    ]
    texts += [
        random_text(60_000, 2000) + " " + items[30],
        random_text(500, 2001),
        items[40][: len(items[40]) // 2],
        *EDGE_CASE_TEXTS,
    ]
    result = with_leaks(
        make_corpus(spark, texts), make_benchmark(spark, items), index_rows=index_rows
    )
    assert leaked_pairs(result) == {(i, i) for i in range(len(items))} | {
        (len(items), 30)
    }
    assert collect_by_id(result, "leaks")[len(items)] == [
        {"similarity": 1.0, "item_id": 30, "first_word": 60_000, "n_words": 35}
    ]


def test_detects_items_with_one_word_replaced_inserted_or_deleted(spark):
    rng = random.Random(1)
    items = [random_text(rng.randrange(30, 70), seed) for seed in range(200)]

    def edit_and_pad(item):
        words = item.split()
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice([[], ["other"], ["other", words[pos]]])
        return " ".join(
            [random_text(rng.randrange(20), item), *words, random_text(20, item * 2)]
        )

    detected = leaked_pairs(
        with_leaks(
            make_corpus(spark, list(map(edit_and_pad, items))),
            make_benchmark(spark, items),
        )
    )
    assert all(doc_id == item_id for doc_id, item_id in detected) and len(
        detected
    ) >= 0.95 * len(items)


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_detection_matches_brute_force_for_edits_at_any_position(spark, threshold):
    items = [
        random_text(size, size)
        for size in [5, 9, 14, 20, 24, *range(29, 41), 54, 59, 80]
    ]
    texts = []
    for words in map(str.split, items):
        for pos in range(len(words)):
            # Synthetic edits: delete or replace one word, insert three, or replace two at separate positions.
            two_replaced = [
                "other" if i in (pos // 2, pos) else word
                for i, word in enumerate(words)
            ]
            edits = [], ["other"], ["one", "two", "three", words[pos]]
            for edited in [
                two_replaced,
                *(words[:pos] + edit + words[pos + 1 :] for edit in edits),
            ]:
                texts.append(
                    " ".join(
                        [
                            random_text(pos % 9, f"a{len(texts)}"),
                            *edited,
                            random_text(pos % 4, f"b{len(texts)}"),
                        ]
                    )
                )
    exact_pairs = leaked_pairs(
        with_leaks(
            make_corpus(spark, texts),
            make_benchmark(spark, items),
            threshold,
            exact=True,
        )
    )
    assert exact_pairs == brute_force_leaks(texts, items, threshold) and 0 < len(
        exact_pairs
    ) < len(texts)
    if threshold == 0.8:
        approximate_pairs = leaked_pairs(
            with_leaks(make_corpus(spark, texts), make_benchmark(spark, items))
        )
        assert approximate_pairs <= exact_pairs and len(
            approximate_pairs
        ) >= 0.95 * len(exact_pairs)


def test_detects_item_without_its_shared_template(spark, as_if_large):
    items = [f"{random_text(45, 1)} {random_text(8, i + 2)}" for i in range(30)]
    texts = [
        f"{random_text(50, 98)} {' '.join(items[3].split()[-12:])}",
        " ".join(items[7].split()[-12:]),
        random_text(45, 1),
    ]
    detected = leaked_pairs(
        with_leaks(make_corpus(spark, texts), make_benchmark(spark, items), exact=True)
    )
    assert detected == brute_force_leaks(texts, items, 0.8) == {(0, 3), (1, 7)}


def test_ignores_reordered_words_and_shared_templates(spark):
    template = random_text(45, 1)
    items = [f"{template} {random_text(8, i + 2)}" for i in range(10)]
    texts = [
        f"{template} {random_text(8, 99)}",
        " ".join(reversed(items[0].split())),
        items[3],
    ]
    assert leaked_pairs(
        with_leaks(make_corpus(spark, texts), make_benchmark(spark, items))
    ) == {(2, 3)}


def test_short_item_is_a_leak_on_whole_text_match_and_a_mention_otherwise(spark):
    items = make_benchmark(
        spark, ["Paris", "two plus two", "who wrote this book", "plus three"]
    )
    docs = make_corpus(
        spark,
        [
            "PARIS!",
            "Who wrote this book?",
            "In Paris, two plus two is four.",
            "Parish: two plus",
        ],
    )
    result = with_leaks(docs, items)
    assert leaked_pairs(result) == {(0, 0), (1, 2)}
    assert collect_by_id(result, "mentions") == {0: [], 1: [], 2: [0, 1], 3: []}


def measure_shuffle_bytes(spark, action):
    """Return the total shuffle bytes written by ``action``, as reported by Spark's status store."""

    def get_total_shuffle_bytes():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            spark._jsc.sc().statusStore().executorSummary("driver").totalShuffleWrite()
        )

    before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - before


def test_texts_are_fingerprinted_once_and_not_shuffled_with_broadcast_disabled(
    spark, as_if_large, tmp_path, monkeypatch
):
    items = [random_text(40, f"item {i}") for i in range(5)]
    texts = [f"{random_text(3000, i)} {items[i] if i < 5 else ''}" for i in range(400)]
    make_corpus(spark, texts).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    plans = capture_write_plans(monkeypatch)
    output_path = str(tmp_path / "kept")
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: drop_contaminated(docs, make_benchmark(spark, items)).write.parquet(
            output_path
        ),
    )
    assert (
        0 < shuffle_bytes < 0.05 * sum(map(len, texts))
        and spark.read.parquet(output_path).count() == 395
    )
    assert (
        sum(plan.count("/docs]") for plan in plans if "regexp_extract_all" in plan) == 1
    )
    assert not any("Python" in plan or "InArrow" in plan for plan in plans)


def test_handles_edge_case_inputs(spark):
    text_a = random_text(20, 1)
    text_b = random_text(20, 2)
    items = make_benchmark(
        spark,
        [(1, text_a), (1, text_a), (None, text_b), (2, None), (3, ""), (4, "is clean")],
    )
    docs = make_corpus(
        spark,
        [(1, text_a), (1, text_a), (1, "this is clean"), (None, text_b), (None, None)],
    )
    leak_counts = Counter(
        (row["doc_id"], len(row["leaks"])) for row in with_leaks(docs, items).collect()
    )
    assert leak_counts == {(1, 1): 2, (1, 0): 1, (None, 1): 1, (None, 0): 1}
    clean_docs = drop_contaminated(
        with_colliding_columns(docs).withColumn("leaks", lit(7)), items
    )
    assert collect_tuples(clean_docs, "doc_id", "text", "leaks") == [
        (None, None, 7),
        (1, "this is clean", 7),
    ]
    assert_colliding_columns_preserved(clean_docs)
    assert drop_contaminated(docs, make_benchmark(spark, [])).count() == 5
    assert with_leaks(make_corpus(spark, []), items).collect() == []
