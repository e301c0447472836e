"""Validate prediction requests, match them to fixtures and diagnose unmatched requests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    dayofmonth,
    format_string,
    hour,
    isnull,
    lit,
    make_timestamp_ntz,
    month,
    when,
    xxhash64,
    year,
)

from matchform.columns import PREDICTORS
from matchform.functions.outcomes import is_home
from matchform.functions.parsing import parse_form_integer
from matchform.operators.cleaning import resolve_aliases
from matchform.operators.keyed import earliest_per_key, lookup_join, sieve
from matchform.runtime import is_broadcastable, materialize

FIXTURE_KEY = ["team", "opponent", "round_no", "season"]

# Index columns needed to look up a fixture, and those needed to also score it.
FIXTURE_ID_COLUMNS = [*FIXTURE_KEY, "comp", "match_date"]
INDEX_COLUMNS = [*FIXTURE_ID_COLUMNS, *PREDICTORS]

# Valid round and season ranges for a request (inclusive).
ROUND_RANGE = (1, 38)
SEASON_RANGE = (2000, 2100)

# User-facing error messages for failed requests.
ERROR_FORMAT = "Error: %s. Please check your inputs."
NOT_FOUND_REASON = (
    "No match found for the given input. Check your team names, round, and season."
)


def is_ok() -> Column:
    """Return whether a request has passed all checks so far."""
    return col("status") == "ok"


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by ``request_id``. Also supports streaming DataFrames."""
    return requests.dropDuplicates(["request_id"])


def validate_fields(requests: DataFrame) -> DataFrame:
    """Parse round and season as integers, and add ``status``: the first validation error, or ``ok``."""
    fields = array("team", "opponent", "round_text", "season_text")
    any_blank = coalesce(array_contains(fields, ""), lit(True))
    status = (
        when(any_blank, "missing_field")
        .when(isnull("round_no") | isnull("season"), "not_integer")
        .when(
            col("round_no").between(*ROUND_RANGE)
            & col("season").between(*SEASON_RANGE),
            "ok",
        )
        .otherwise("out_of_range")
    )
    parsed_cols = {
        "round_no": parse_form_integer(col("round_text")),
        "season": parse_form_integer(col("season_text")),
    }
    return (
        requests.withColumns(parsed_cols)
        .withColumn("status", status)
        .drop("round_text", "season_text")
    )


def build_fixture_index(
    model_table: DataFrame, columns: Sequence[str] = INDEX_COLUMNS
) -> DataFrame:
    """Materialize the earliest fixture per ``FIXTURE_KEY``. Keys can repeat because a replay has the same round.

    ``model_table`` is scanned several times, so it should already be materialized.
    """
    fixtures = model_table.select(*columns)
    # Duplicate keys are rare. Detect them by hash to avoid shuffling the remaining fixtures.
    hashed = fixtures.withColumn("_fixture_hash", xxhash64(*FIXTURE_KEY))
    possible_duplicates, unique_fixtures = sieve(
        hashed,
        hashed.groupBy("_fixture_hash").count().filter("count > 1").drop("count"),
    )
    deduplicated = earliest_per_key(
        possible_duplicates.select(fixtures.columns),
        FIXTURE_KEY,
        ["match_date", "comp"],
    )
    return materialize(deduplicated.union(unique_fixtures.select(fixtures.columns)))


def with_fixture(validated: DataFrame, index: DataFrame) -> DataFrame:
    """Join valid requests to the fixture index, setting the status to ``not_found`` where there is no match."""
    candidates = (
        index
        if is_broadcastable(index)
        else sieve(index, validated.filter(is_ok()).select(FIXTURE_KEY))[0]
    )
    lookup = candidates.withColumn("status", lit("ok"))
    joined = lookup_join(validated, lookup, [*FIXTURE_KEY, "status"], ["request_id"])
    status = when(is_ok() & isnull("match_date"), "not_found").otherwise(col("status"))
    return joined.withColumn("status", status)


def error_message() -> Column:
    """Return the error message for a request's status, or null for ``ok``."""
    reason = when(col("status") == "not_found", NOT_FOUND_REASON).otherwise(
        col("status")
    )
    return when(~is_ok(), format_string(ERROR_FORMAT, reason))


def hourly_counts(requests: DataFrame) -> DataFrame:
    """Count requests by hour and status. The hour is built from date parts to avoid time zone conversion."""
    date_parts = [extract("received_at") for extract in (year, month, dayofmonth, hour)]
    hour_start = make_timestamp_ntz(*date_parts, lit(0), lit(0))
    return requests.groupBy(hour_start.alias("hour_start"), "status").agg(
        count("*").alias("n_requests")
    )


def _with_match_flag(
    request_keys: DataFrame,
    name: str,
    fixtures: DataFrame,
    on: Mapping[str, str],
    base_keys: DataFrame,
) -> DataFrame:
    """Add the flag ``name``, true if any fixture matches. ``on`` maps fixture columns to request columns.

    ``base_keys`` is ``request_keys`` without any flags. It is used to prune non-matching fixtures before the shuffle.
    """
    fixture_keys = fixtures.select(
        *[
            col(fixture_col).alias(request_col)
            for fixture_col, request_col in on.items()
        ]
    )
    if not is_broadcastable(fixtures):
        fixture_keys, _ = sieve(fixture_keys, base_keys.select(fixture_keys.columns))
    return request_keys.join(
        fixture_keys.distinct().withColumn(name, lit(True)), list(on.values()), "left"
    )


def diagnose_unmatched_requests(
    requests: DataFrame, index: DataFrame, clean: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return a reason for each ``not_found`` request, based on the first single correction that yields a match.

    Each distinct fixture key is evaluated once, regardless of how many requests share it.
    """
    unmatched = materialize(
        requests.filter(col("status") == "not_found").select("request_id", *FIXTURE_KEY)
    )
    request_keys = unmatched.select(FIXTURE_KEY).distinct()
    for side in ("team", "opponent"):
        request_keys = resolve_aliases(
            request_keys.withColumn(f"short_{side}", col(side)),
            aliases,
            f"short_{side}",
            FIXTURE_KEY,
        )
    request_keys = base_keys = materialize(request_keys)

    identity_mapping = {name: name for name in FIXTURE_KEY}
    checks = {
        "no_features": (clean.filter(is_home()), identity_mapping),
        "long_spelling": (
            index,
            {**identity_mapping, "team": "short_team", "opponent": "short_opponent"},
        ),
        "sides_swapped": (
            index,
            {**identity_mapping, "team": "opponent", "opponent": "team"},
        ),
        "wrong_round": (
            index,
            {name: name for name in FIXTURE_KEY if name != "round_no"},
        ),
    }
    for name, (fixtures, on) in checks.items():
        request_keys = _with_match_flag(request_keys, name, fixtures, on, base_keys)
    reason = coalesce(*[when(col(name), name) for name in checks], lit("unknown"))
    reasons = request_keys.select(*FIXTURE_KEY, reason.alias("reason"))
    return lookup_join(unmatched, reasons, FIXTURE_KEY, ["request_id"]).select(
        "request_id", "reason"
    )
