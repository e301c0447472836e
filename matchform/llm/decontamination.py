"""Detect benchmark contamination in documents, using only built-in Spark SQL functions.

1. Items are bucketed by length, and a sliding window of each bucket's size is applied to every document. Items are
   fingerprinted at every offset, so document windows can use a small stride and still align exactly with a copy.
2. A block index over the item fingerprints finds every document window within the Hamming radius; see ``windows``.
3. Each match gives the expected position of the full item, and that passage is extracted in the same scan. Only the
   passages are shuffled, and each is verified against its item using weighted shingles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    bit_or,
    bool_and,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from matchform.llm.corpus import (
    document_key,
    pack_columns,
    stage,
    unpack_columns,
    sanitize_text,
)
from matchform.llm.windows import (
    MAX_PHRASE_WORDS,
    WINDOW_SIZES,
    compute_window_fingerprints,
    with_block_key,
    with_probe_key,
)
from matchform.operators.keyed import salted_join, lookup_join
from matchform.runtime import is_broadcastable

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
HAMMING_RADIUS = 7

# Broadcast threshold for the index. Rows are about 60 bytes each, and this covers roughly 100,000 items of 40 words.
MAX_INDEX_ROWS = 5_000_000

# Each item uses the largest window that still fits if 20% of its words are missing.
_WINDOW_FRACTION = 0.8

# Size, in 64-bit words, of the Bloom filter that prunes non-matching documents before a join.
_BLOOM_FILTER_WORDS = 1 << 21

_CANDIDATE_KEY = ["doc", "item", "n_words", "first_word"]


def _tokenize_words() -> Column:
    """Split text into lowercase alphanumeric words. Sharp s is folded to "ss", since uppercasing expands it to "SS"."""
    casefolded = replace(lower(sanitize_text()), lit("ß"), lit("ss"))
    return regexp_extract_all(casefolded, lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _build_shingles(words_col: str) -> Column:
    starts = sequence(lit(1), greatest(F.size(words_col) - SHINGLE_WORDS + 1, lit(1)))
    return transform(
        starts, lambda start: array_join(F.slice(words_col, start, SHINGLE_WORDS), " ")
    )


def _deduplicate_items(benchmark: DataFrame, exact: bool) -> DataFrame:
    """Return the distinct items that have at least one word, with a surrogate key ``item`` and a ``window`` size."""
    items = (
        benchmark.select("item_id", _tokenize_words().alias("words"))
        .distinct()
        .withColumn("n_words", F.size("words"))
    )
    phrase_size = least("n_words", lit(MAX_PHRASE_WORDS))
    max_window_size = array_max(
        F.filter(
            lit(list(WINDOW_SIZES)),
            lambda size: size <= _WINDOW_FRACTION * col("n_words"),
        )
    )
    sized_df = items.filter("n_words > 0").withColumn(
        "window", phrase_size if exact else greatest(phrase_size, max_window_size)
    )
    return stage(sized_df.withColumn("item", monotonically_increasing_id()))


def _build_index(items: DataFrame, window_sizes: list[int], radius: int) -> DataFrame:
    """Build an index with the block ``key`` and ``item_fingerprint`` of the window at each ``offset`` of each item."""
    windows_df = compute_window_fingerprints(
        items.withColumn("sizes", array("window")),
        ["item", "n_words"],
        window_sizes,
        False,
    )
    # Within a document, the hash of an item's last word may depend on the text after it. Phrase hashes do not.
    entries_df = with_block_key(
        windows_df.filter(f"start + size < n_words OR size <= {MAX_PHRASE_WORDS}"),
        radius,
    )
    return stage(
        entries_df.selectExpr(
            "key",
            "item",
            "n_words",
            "start AS offset",
            "fingerprint AS item_fingerprint",
        )
    )


def _split_by_bloom_filter(
    docs: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows by a broadcast Bloom filter on ``doc`` into those possibly in ``keys_df`` and those definitely not."""
    word_index = expr(
        f"pmod(shiftright(xxhash64(doc), 6), {_BLOOM_FILTER_WORDS})"
    ).alias("word")
    bit_mask = expr("shiftleft(1L, int(xxhash64(doc) & 63))")
    bloom_df = keys_df.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
    joined_df = docs.select("*", word_index).join(broadcast(bloom_df), "word", "left")
    might_contain = coalesce("bits", lit(0)).bitwiseAND(bit_mask) != 0
    return joined_df.filter(might_contain).select(docs.columns), joined_df.filter(
        ~might_contain
    ).select(docs.columns)


def _extract_passage() -> Column:
    """Extract the ``words`` at the item's expected position, with a margin on both sides to allow for insertions."""
    margin = ceil((1 - _WINDOW_FRACTION) * col("n_words")).cast("int")
    start = greatest(col("first_word") - margin, lit(0))
    end = col("first_word") + col("n_words") + margin
    return array_join(F.slice("words", start + 1, end - start), " ").alias("passage")


def _find_candidates(
    docs: DataFrame, items: DataFrame, radius: int, index_rows: int
) -> DataFrame:
    """Return a candidate ``passage`` for each ``doc``, ``item`` and ``first_word`` with a window match within ``radius``.

    ``support`` increases with the number of windows that agree on the position and with their similarity. The corpus
    is fingerprinted once. If the index is too large to broadcast, the blocks that pass its prefilter are
    shuffle-joined to it without their text, and the matching documents are rescanned to extract the passages.
    """
    window_sizes = sorted(
        row["window"] for row in items.select("window").distinct().collect()
    ) or [MAX_PHRASE_WORDS]
    index_df = _build_index(items, window_sizes, radius)
    distance = expr("bit_count(fingerprint ^ item_fingerprint)")
    tokenized_df = docs.select(
        document_key(),
        _tokenize_words().alias("words"),
        lit(window_sizes).alias("sizes"),
    )
    support = F.sum(radius + 1 - distance).alias("support")

    def build_probes(*keep_columns: str) -> DataFrame:
        return with_probe_key(
            compute_window_fingerprints(tokenized_df, keep_columns, window_sizes, True),
            index_df,
            radius,
        )

    def filter_matches(joined_df: DataFrame) -> DataFrame:
        return joined_df.filter(distance <= radius).withColumn(
            "first_word", col("start") - col("offset")
        )

    if index_df.count() <= index_rows:
        joined_df = build_probes("doc", "words").join(broadcast(index_df), "key")
        return (
            filter_matches(joined_df)
            .groupBy(*_CANDIDATE_KEY, _extract_passage())
            .agg(support)
        )

    joined_df = salted_join(
        stage(build_probes("doc")),
        index_df,
        ["key"],
        ["doc", "start"],
        ["item", "offset"],
        "inner",
    )
    positions_df = filter_matches(joined_df).groupBy(*_CANDIDATE_KEY).agg(support)
    doc_positions_df = stage(
        positions_df.groupBy("doc").agg(
            collect_list(struct(*positions_df.columns[1:])).alias("places")
        )
    )
    matched_docs_df = (
        _split_by_bloom_filter(docs.select(document_key(), "text"), doc_positions_df)[0]
        .distinct()
        .join(doc_positions_df, "doc")
    )
    matched_words_df = matched_docs_df.select(
        "doc", "places", _tokenize_words().alias("words")
    )
    return matched_words_df.select("doc", "words", inline("places")).select(
        *positions_df.columns, _extract_passage()
    )


def _compute_shingle_weights(items: DataFrame) -> DataFrame:
    """Collect each item's distinct shingles into ``groups`` of equal weight, using inverse item frequency."""
    shingles_df = items.select(
        "item",
        "item_id",
        explode(array_distinct(_build_shingles("words"))).alias("shingle"),
    )
    counts_df = stage(shingles_df.groupBy("shingle").agg(count("*").alias("n_items")))
    weighted_df = lookup_join(shingles_df, counts_df, ["shingle"], ["item"], "n_items")
    groups_df = weighted_df.groupBy("item", "item_id", "n_items").agg(
        collect_list("shingle").alias("shingles")
    )
    group = struct((1 / col("n_items")).alias("weight"), "shingles")
    return groups_df.groupBy("item", "item_id").agg(
        sort_array(collect_list(group)).alias("groups")
    )


def _sum_shingle_weights(
    select_shingles: Callable[[Column], Column] = lambda shingles: shingles,
) -> Column:
    return aggregate(
        "groups",
        lit(0.0),
        lambda acc, group: acc
        + group["weight"] * F.size(select_shingles(group["shingles"])),
    )


def _verify_candidates(
    candidates_df: DataFrame, weights_df: DataFrame, threshold: float
) -> DataFrame:
    """Return the leaks ``found`` and items ``mentioned`` for each ``doc`` with a passage that reaches ``threshold``."""
    pairs_df = lookup_join(
        candidates_df, weights_df, ["item"], ["doc", "first_word"]
    ).withColumn("words", split("passage", " "))
    is_short = col("n_words") < SHINGLE_WORDS
    has_phrase = expr(
        "contains(' ' || passage || ' ', ' ' || groups[0].shingles[0] || ' ')"
    )
    containment = (
        _sum_shingle_weights(lambda shingles: array_intersect(shingles, "present"))
        / _sum_shingle_weights()
    )
    similarity = when(is_short, has_phrase.cast("double")).otherwise(
        F.round(containment, 12)
    )
    scored_df = pairs_df.withColumn("present", _build_shingles("words")).withColumn(
        "similarity", similarity
    )

    leak = struct(
        "similarity",
        "item_id",
        greatest("first_word", lit(0)).alias("first_word"),
        "n_words",
    )
    # Because of the margin, a passage offset by a few words can score the same, so break ties by support and position.
    rank_key = struct("similarity", "support", -col("first_word"))
    is_mention = bool_and(is_short & (F.size("words") > col("n_words"))).alias(
        "is_mention"
    )
    best_matches_df = scored_df.groupBy("doc", "item").agg(
        max_by(leak, rank_key).alias("leak"), is_mention
    )
    leaks = sort_array(
        collect_list(when(~col("is_mention"), col("leak"))), asc=False
    ).alias("found")
    mentions = sort_array(collect_list(when(col("is_mention"), col("leak"))))[
        "item_id"
    ].alias("mentioned")
    return (
        best_matches_df.filter(col("leak.similarity") >= threshold)
        .groupBy("doc")
        .agg(leaks, mentions)
    )


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    radius: int = HAMMING_RADIUS,
    index_rows: int = MAX_INDEX_ROWS,
    exact: bool = False,
) -> DataFrame:
    """Add ``leaks``: the ``benchmark`` items (``item_id``, ``text``) found in each document, most similar first.

    Each leak has ``similarity``, ``item_id``, and the ``first_word`` and ``n_words`` of its best passage. Ties are
    broken by best window alignment, then by earliest position. Similarity is the fraction of the item's five-word
    shingles present in the passage, each weighted by the inverse of the number of items that contain it. Case,
    punctuation and whitespace are ignored. A passage spans the item's length plus a 20% margin on each side.

    A verbatim item is always detected, and an edited one is detected if any window stays within ``radius``. With
    ``exact``, all windows are four words long, so no passage that reaches ``threshold`` is missed, but every phrase
    shared by a document and an item becomes a candidate. ``index_rows`` affects only the query plan, not the result.

    An item shorter than five words can match by chance, so it counts as a leak only if the text has no other words.
    A longer text that contains it lists its id in ``mentions`` instead. Items with no words never match, and
    duplicate items count once.

    Texts of any length are searched in full. Null and empty texts have no leaks, and duplicate rows get the same
    result. Ids may be null or non-unique, and either input may be empty. Existing ``leaks`` and ``mentions`` columns
    are overwritten.
    """
    items = _deduplicate_items(benchmark, exact)
    candidates_df = stage(_find_candidates(docs, items, radius, index_rows))
    matches_df = stage(
        _verify_candidates(
            candidates_df, stage(_compute_shingle_weights(items)), threshold
        )
    )

    keyed_df = pack_columns(docs).select("*", document_key())
    if is_broadcastable(matches_df):
        joined_df = keyed_df.join(broadcast(matches_df), "doc", "left")
    else:
        maybe_matched_df, unmatched_df = _split_by_bloom_filter(keyed_df, matches_df)
        joined_df = maybe_matched_df.join(matches_df, "doc", "left").unionByName(
            unmatched_df, allowMissingColumns=True
        )
    new_columns = {
        "leaks": coalesce("found", array()),
        "mentions": coalesce("mentioned", array()),
    }
    return unpack_columns(joined_df, docs.columns, new_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Drop the rows in which ``with_leaks`` finds a leak, preserving all input columns."""
    annotated_df = with_leaks(pack_columns(docs), benchmark, threshold)
    return unpack_columns(annotated_df.filter(F.size("leaks") == 0), docs.columns)
