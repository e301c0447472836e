import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from matchform.llm.corpus import SCHEMAS, stage
from matchform.runtime import create_small_df
from tests.llm.support import (
    JAPANESE_TEXTS,
    assert_colliding_columns_preserved,
    collect_by_id,
    random_text,
    with_colliding_columns,
)
from tests.support import collect_tuples

BENCHMARK_ITEM = random_text(30, "item")


@pytest.fixture
def data_dir(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def make_documents(spark, rows):
    return create_small_df(
        spark,
        [(doc_id, text, lang, None, None) for doc_id, text, lang in rows],
        SCHEMAS["documents"],
    )


def test_each_stage_drops_expected_documents_and_preserves_clean_ones(spark, data_dir):
    clean_texts = {doc_id: random_text(3000, doc_id) for doc_id in range(6)}
    rows = [
        (doc_id, f"{text}\nPage {doc_id} of the made-up site", "xx")
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        (10, "12 34", "xx"),
        (11, None, None),
        (12, random_text(50, 1, "жзийклд"), None),
        (13, "Page 9 of the made-up site", "xx"),
    ]
    rows += [
        (20, clean_texts[1].upper(), None),
        rows[2],
        (30, f"{random_text(90, 30)} {BENCHMARK_ITEM}", "xx"),
        (None, random_text(90, 31), "xx"),
    ]

    docs = with_colliding_columns(make_documents(spark, rows))
    dropped_ids_by_stage = [[10, 11, 12], [13], [2, 20], [30]]
    for (_, transform), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_ids_by_stage
    ):
        result = stage(transform(spark, docs, data_dir))
        expected = collect_tuples(docs, "doc_id")
        for doc_id in dropped_ids:
            expected.remove((doc_id,))
        assert (
            result.dtypes == docs.dtypes
            and collect_tuples(result, "doc_id") == expected
        )
        docs = result
    assert_colliding_columns_preserved(docs)
    assert collect_by_id(docs, "text") == {
        **clean_texts,
        0: rows[0][1],
        None: rows[-1][1],
    }
    assert collect_by_id(docs, "n_chars")[1] == len(clean_texts[1])
    assert (
        collect_tuples(corpus_pipeline.tokenize(spark, docs, data_dir), "round_trip")
        == [(True,)] * 7
    )


@pytest.mark.parametrize(
    "number, expected",
    enumerate(
        [
            [None, 3, 4, 4],
            [None, 3, 4, 4],
            [None, 1, 3, 4],
            [None, 1, 2, 4, 4],
            [None, 1, 2, 3, 4, 4],
        ]
    ),
)
def test_each_stage_in_isolation_handles_null_empty_long_and_duplicate_texts(
    spark, data_dir, number, expected
):
    rows = [
        (1, None, None),
        (2, "", "xx"),
        (3, f"{random_text(150_000, 3)} {BENCHMARK_ITEM}", "xx"),
        *[(4, random_text(50, 4), "xx")] * 2,
    ]
    docs = with_colliding_columns(
        make_documents(spark, [*rows, (None, random_text(20_000, 5), "xx")])
    )
    assert [
        doc_id
        for (doc_id,) in collect_tuples(
            corpus_pipeline.STAGES[number][1](spark, docs, data_dir), "doc_id"
        )
    ] == expected


def test_unrelated_sentences_without_word_spacing_are_not_boilerplate(spark, data_dir):
    docs = make_documents(
        spark, [(doc_id, text, "ja") for doc_id, text in enumerate(JAPANESE_TEXTS)]
    )
    assert collect_by_id(
        corpus_pipeline.drop_boilerplate(spark, docs, data_dir), "text"
    ) == dict(enumerate(JAPANESE_TEXTS))


def test_language_filter_keeps_only_requested_languages(spark, data_dir):
    alphabets = {"aa": "aeibcdf", "bb": "aeoklmn"}
    rows = [
        (doc_id, random_text(300, doc_id, alphabets[lang]), lang)
        for doc_id, lang in enumerate(["aa", "bb"] * 5)
    ]
    result = corpus_pipeline.keep_known_languages(
        spark, make_documents(spark, rows), data_dir, languages=["bb"]
    )
    assert collect_tuples(result, "lang") == [("bb",)] * 5


def test_language_filter_without_labels_keeps_texts_containing_letters(spark, data_dir):
    docs = make_documents(spark, [(1, "some words", None), (2, "1 2", None)])
    assert collect_tuples(
        corpus_pipeline.keep_known_languages(spark, docs, data_dir), "doc_id"
    ) == [(1,)]


def test_empty_corpus_produces_no_tokens(spark, data_dir):
    make_documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []


def test_pipeline_retains_most_sample_documents(spark, sample_dir):
    rows = collect_tuples(
        corpus_pipeline.run(spark, sample_dir), "doc_id", "round_trip"
    )
    total = spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    assert 0.8 * total < len(rows) == len(set(rows)) < total and all(
        round_trip_ok for _, round_trip_ok in rows
    )
