"""Boilerplate line removal, including lines that differ only in names, dates or numbers.

Lines are parsed with a fixed-depth template tree, based on He et al., "Drain: An Online Log Parsing Approach with
Fixed Depth Tree" (2017). Each line is assigned to a leaf by its token count and leading tokens. An online parser
would then merge the leaf's lines sequentially, in a single task and with an order-dependent result. This version
uses token frequencies over the leaf's distinct lines instead: a token is a variable field if it is much rarer at its
position than the line's other tokens. This only requires counts, so a leaf of any size is distributed across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from matchform.llm.corpus import document_key, stage, sanitize_text, join_doc_results
from matchform.operators.keyed import lookup_join

MIN_DOCUMENTS = 5
LEADING_TOKENS = 2
SIMILARITY_THRESHOLD = 0.6

# With fewer fixed tokens than this, short sentences would share a template by chance.
_MIN_FIXED_TOKENS = 4

# Email addresses, URLs and paths, and numbers, dates and IDs are masked as variable fields up front. The patterns are
# ASCII-only and stop where other text begins, since in a script without spaces one token can be a whole sentence.
_FIELD_PATTERNS = (
    r"(?<![.+-])[\w.+-]*+@\w[\w.-]*+",
    r"(?:\w++:)?+/[!-~]*+",
    r"(?<!-)[A-Za-z_-]*+\d(?:[\w-]++|[.:,/](?=\d))*+",
)
_FIELD_CHARACTERS = "0-9@/"
_WILDCARD = "<*>"


def _let(value: Column, func) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if it is referenced repeatedly or inside a lambda."""
    return transform(array(value), func)[0]


def _token_count(line: Column) -> Column:
    return octet_length(line) - octet_length(replace(line, lit(" "))) + 1


def _normalize_line(line: Column) -> Column:
    """Collapse whitespace and replace recognised variable fields with wildcards.

    A line with no letters outside its fields is a data row rather than a template, so it is left unmasked.
    """

    def mask_fields(cleaned: Column) -> Column:
        masked = regexp_replace(
            cleaned, rf"(?<!\w)(?:{'|'.join(_FIELD_PATTERNS)})", _WILDCARD
        )
        template = _let(
            masked, lambda shape: when(shape.rlike(r"\p{L}"), shape).otherwise(cleaned)
        )
        return when(cleaned.rlike(f"[{_FIELD_CHARACTERS}]"), template).otherwise(
            cleaned
        )

    has_extra_whitespace = (
        line.contains("  ") | line.contains("\t") | line.contains("\r")
    )
    return _let(
        trim(
            when(has_extra_whitespace, regexp_replace(line, "[ \t\r]+", " ")).otherwise(
                line
            )
        ),
        mask_fields,
    )


def _split_lines() -> Column:
    return split(sanitize_text(), "\n")


def _assign_leaves(docs: DataFrame, leading_tokens: int) -> DataFrame:
    """Return ``doc``, ``line_no``, and the ``leaf`` and ``shape`` (normalised line) hashes of each non-blank line."""
    shapes = docs.select(
        document_key(), transform(_split_lines(), _normalize_line).alias("shapes")
    )
    lines = shapes.select(
        "doc", posexplode_outer("shapes").alias("line_no", "line")
    ).filter(col("line") != "")
    leaf = xxhash64(
        _token_count(col("line")), substring_index("line", " ", leading_tokens)
    )
    return lines.select(
        "doc", "line_no", leaf.alias("leaf"), xxhash64("line").alias("shape")
    )


def _get_template_candidates(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each distinct shape's text as ``line``. A shape alone in its leaf is its own template and is skipped."""
    example = F.min(struct("doc", "line_no")).alias("example")
    shapes = stage(lines.groupBy("leaf", "shape").agg(example))
    leaves = stage(
        shapes.groupBy("leaf")
        .agg(count("*").alias("n_shapes"))
        .filter(col("n_shapes") > 1)
    )
    candidates = lookup_join(shapes, leaves, ["leaf"], ["shape"], "n_shapes").filter(
        isnotnull("n_shapes")
    )
    entries = collect_list(struct("example.line_no", "leaf", "shape")).alias("wanted")
    entries_by_doc = stage(candidates.groupBy("example.doc").agg(entries))

    def fetch_lines(doc_lines: Column) -> Column:
        return transform(
            "wanted",
            lambda entry: entry.withField(
                "line", _normalize_line(doc_lines[entry["line_no"]])
            ),
        )

    candidate_lines = (
        docs.select(document_key(), "text")
        .join(entries_by_doc, "doc")
        .select(inline(_let(_split_lines(), fetch_lines)))
    )
    return candidate_lines.select("leaf", "shape", "line").distinct()


def _infer_templates(candidates: DataFrame, similarity: float) -> DataFrame:
    """Return a ``template`` hash for each shape that shares enough tokens with other shapes in its leaf."""
    n_fixed = greatest(
        ceil(_token_count(col("line")) * similarity), lit(_MIN_FIXED_TOKENS)
    ).cast("int")
    tokens = candidates.withColumn("n_fixed", n_fixed).select(
        "*", posexplode(split("line", " "))
    )
    token_slots = tokens.select(
        "leaf", "shape", "n_fixed", xxhash64("leaf", "pos", "col").alias("slot")
    )
    slot_counts = stage(
        token_slots.groupBy("slot")
        .agg(count("*").alias("votes"))
        .filter(col("votes") > 1)
    )

    shared_tokens = lookup_join(
        token_slots, slot_counts, ["slot"], ["shape"], "votes"
    ).filter(isnotnull("votes"))
    ranking = sort_array(collect_list(struct("votes", "slot")), asc=False).alias(
        "ranking"
    )
    ranked = (
        shared_tokens.groupBy("leaf", "shape", "n_fixed")
        .agg(ranking)
        .filter(size("ranking") >= col("n_fixed"))
    )
    # The n_fixed most frequent tokens are fixed, as is any token with over half the count of the rarest of them.
    cutoff_count = element_at("ranking", col("n_fixed"))["votes"]
    fixed_slots = F.filter("ranking", lambda token: 2 * token["votes"] > cutoff_count)[
        "slot"
    ]
    return ranked.select("leaf", "shape", xxhash64(fixed_slots).alias("template"))


def extract_line_templates(
    docs: DataFrame,
    leading_tokens: int = LEADING_TOKENS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return the ``doc``, zero-based ``line_no``, ``leaf`` and ``template`` of each non-blank line.

    ``similarity`` is the minimum fraction of a line's tokens, including masked fields, that its template keeps fixed.
    """
    lines = stage(_assign_leaves(docs, leading_tokens))
    templates = stage(
        _infer_templates(stage(_get_template_candidates(docs, lines)), similarity)
    )
    parsed = lookup_join(lines, templates, ["leaf", "shape"], ["doc", "line_no"])
    return parsed.select(
        "doc", "line_no", "leaf", coalesce("template", "shape").alias("template")
    )


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    keep_first: bool = False,
    leading_tokens: int = LEADING_TOKENS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Remove lines from ``text`` whose template occurs in at least ``min_documents`` distinct texts.

    The removed line numbers are listed in ``dropped_lines``. With ``keep_first``, the document with the lowest ID
    keeps its lines. Exact duplicates of a text, including duplicate rows, count once, since a duplicated document
    is not boilerplate. Neither is a line that repeats within only one document.

    No rows are dropped. Blank lines and null texts are preserved, and a text that loses every line becomes empty.
    Texts and lines are never truncated, and empty input gives empty output. IDs may be null or non-unique, and an
    existing ``dropped_lines`` column is replaced.
    """
    template_key = ["leaf", "template"]
    lines = stage(extract_line_templates(docs, leading_tokens, similarity))
    by_text = lines.groupBy(*template_key, "doc.text_hash").agg(
        F.min("doc.doc_id").alias("first"), count("*").alias("n")
    )
    agg_exprs = (
        count("*").alias("n_texts"),
        F.min("first").alias("first"),
        F.sum("n").alias("n_lines"),
    )
    recurring = stage(
        by_text.groupBy(*template_key)
        .agg(*agg_exprs)
        .filter(col("n_texts") >= min_documents)
    )

    dropped = lookup_join(
        lines, recurring, template_key, ["doc", "line_no"], "n_lines"
    ).filter(isnotnull("n_lines"))
    if keep_first:
        dropped = dropped.filter(~col("first").eqNullSafe(col("doc.doc_id")))
    dropped_by_doc = stage(
        dropped.groupBy("doc").agg(sort_array(collect_set("line_no")).alias("dropped"))
    )

    def rebuild_text(doc_lines: Column) -> Column:
        retained_line_nos = array_except(
            sequence(lit(0), size(doc_lines) - 1), "dropped"
        )
        return array_join(
            transform(retained_line_nos, lambda line_no: doc_lines[line_no]), "\n"
        )

    text = when(isnull("dropped"), col("text")).otherwise(
        _let(_split_lines(), rebuild_text)
    )
    return join_doc_results(
        docs,
        dropped_by_doc,
        {"text": text, "dropped_lines": coalesce("dropped", array())},
    )
