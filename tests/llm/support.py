"""Small test corpora. All texts are synthetic."""

import random

from matchform.runtime import create_small_df

# Names that collide with the operators' internal columns.
COLLIDING_COLUMNS = [
    "doc",
    "others",
    "spans",
    "found",
    "dropped",
    "copies",
    "c0",
    "c2",
    "line",
    "words",
    "odd.`name",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "\x00",
    "12 34",
    "İstanbul ǅ ß ÉÈ 😀👩‍👩‍👧 漢字かな ١٢٣",
    "tab\tand\x0bother\x0cspaces\r\n\x1c\x85\xa0 here",
]

# Unrelated sentences that share their first word and each contain a digit.
JAPANESE_TEXTS = [
    "概要 昨日3人の友達と山に登った。",
    "概要 この本は2冊目です。",
    "概要 駅まで5分歩く。",
    "概要 猫が4匹寝ている。",
    "概要 会議は9時に始まる。",
]
CHINESE_TEXTS = [
    "简介 我买了3个苹果。",
    "简介 他学了2年法语。",
    "简介 火车晚点15分钟。",
    "简介 楼下有4家商店。",
    "简介 今天气温28度。",
]


def make_corpus(spark, texts, partitions=3):
    """Build a documents DataFrame from texts (numbered from 0) or explicit ``(doc_id, text)`` pairs."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_small_df(spark, rows, "doc_id bigint, text string").repartition(
        partitions
    )


def with_colliding_columns(docs):
    return docs.selectExpr("*", *["'mine'"] * len(COLLIDING_COLUMNS)).toDF(
        *docs.columns, *COLLIDING_COLUMNS
    )


def assert_colliding_columns_preserved(result):
    rows = result.collect()
    assert rows and all(
        row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS
    )


def collect_by_id(df, column):
    return {
        row["doc_id"]: row[column]
        for row in df.select("doc_id", column).toArrow().to_pylist()
    }


def random_text(n_words, seed, alphabet="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def load_sample_texts(spark, data_dir):
    return collect_by_id(spark.read.parquet(f"{data_dir}/documents.parquet"), "text")
