"""Prediction request handling, shared by the batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from matchform.functions.outcomes import format_prediction
from matchform.models.blocks import Ensemble
from matchform.models.estimators import with_prediction
from matchform.operators.keyed import sieve
from matchform.operators.requests import (
    FIXTURE_KEY,
    validate_fields,
    error_message,
    is_ok,
    with_fixture,
)
from matchform.runtime import is_broadcastable, repartition_for_parallelism


def answer_requests(
    requests: DataFrame, index: DataFrame, model: Ensemble | None
) -> DataFrame:
    """Return one row per request, with ``Win`` or ``Non-Win`` for its fixture in ``index``, or an error message.

    Model inference costs far more than a join, so only requested fixtures are scored, and each only once.
    """
    validated_requests = validate_fields(requests)
    requested_keys = validated_requests.filter(is_ok()).select(FIXTURE_KEY)
    candidates = index if is_broadcastable(index) else sieve(index, requested_keys)[0]
    requested_fixtures = candidates.join(
        requested_keys.distinct(), FIXTURE_KEY, "left_semi"
    )
    scored = with_prediction(
        repartition_for_parallelism(requested_fixtures, *FIXTURE_KEY), model
    )
    predictions = scored.select(
        *FIXTURE_KEY,
        "match_date",
        format_prediction(col("predicted")).alias("prediction"),
    )
    responses = with_fixture(validated_requests, predictions).withColumn(
        "error_text", error_message()
    )
    return responses.select(
        "request_id", "status", "match_date", "prediction", "error_text"
    )
