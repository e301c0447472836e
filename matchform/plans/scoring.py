"""Jobs that score prediction requests and predict upcoming fixtures.

Requests are read from ``requests_path`` or ``predict_requests``. The model table is read from ``features_path`` or
built from the log.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, when

from matchform.columns import LABEL, MATCH_KEY, PREDICTORS
from matchform.functions.outcomes import is_played, format_prediction, win_label
from matchform.models.answers import answer_requests
from matchform.models.blocks import Ensemble
from matchform.models.estimators import FIXED_FOREST, fit, with_prediction
from matchform.models.store import load_model, save_model
from matchform.operators.keyed import sieve
from matchform.operators.metrics import summary_metrics, confusion_counts
from matchform.operators.requests import (
    FIXTURE_KEY,
    FIXTURE_ID_COLUMNS,
    validate_fields,
    deduplicate_requests,
    build_fixture_index,
    is_ok,
    diagnose_unmatched_requests,
    with_fixture,
)
from matchform.plans.inputs import load_features, load_fixture_index, load_model_table
from matchform.plans.updates import (
    refresh_match_features,
    initialize_stored_features,
    upsert_match_log,
)
from matchform.runtime import materialize
from matchform.sources import files
from matchform.sources.tables import OutputFolder, read_table


def _load_requests(
    spark: SparkSession, data_dir: str, requests_path: str | None
) -> DataFrame:
    return deduplicate_requests(
        read_table(spark, data_dir, "predict_requests", requests_path)
    )


def save_fixed_forest(model_table: DataFrame, model_path: str) -> Ensemble | None:
    """Fit the fixed-hyperparameter forest on the full model table and save it. Return None if the table is empty."""
    model = fit(model_table)
    if model is not None:
        save_model(
            model_table.sparkSession,
            model,
            model_path,
            {"params": asdict(FIXED_FOREST)},
        )
    return model


def _train_and_reload(
    model_table: DataFrame, model_path: str
) -> tuple[Ensemble | None, Ensemble | None]:
    fitted_model = save_fixed_forest(model_table, model_path)
    return fitted_model, (
        None
        if fitted_model is None
        else load_model(model_table.sparkSession, model_path)
    )


def validate_requests(
    spark: SparkSession, data_dir: str, *, requests_path: str | None = None
) -> DataFrame:
    """Validate the four fields of each request and parse its round and season."""
    return validate_fields(_load_requests(spark, data_dir, requests_path)).select(
        "request_id", *FIXTURE_KEY, "status"
    )


def lookup_fixture_features(
    spark: SparkSession,
    data_dir: str,
    *,
    requests_path: str | None = None,
    features_path: str | None = None,
) -> DataFrame:
    """Look up the nine predictors for each valid request's fixture."""
    valid_requests = validate_fields(
        _load_requests(spark, data_dir, requests_path)
    ).filter(is_ok())
    joined = with_fixture(
        valid_requests, load_fixture_index(spark, data_dir, features_path)
    )
    return joined.select(
        "request_id", is_ok().alias("found"), "comp", "match_date", *PREDICTORS
    )


def request_miss_reasons(
    spark: SparkSession, data_dir: str, *, requests_path: str | None = None
) -> DataFrame:
    """Diagnose unmatched valid requests: missing features, a long-form team name, swapped teams or a wrong round."""
    features = load_features(spark, data_dir)
    index = build_fixture_index(
        materialize(features.model_table.select(FIXTURE_ID_COLUMNS)), FIXTURE_ID_COLUMNS
    )
    joined = with_fixture(
        validate_fields(_load_requests(spark, data_dir, requests_path)), index
    )
    return diagnose_unmatched_requests(
        joined, index, features.sides, read_table(spark, data_dir, "team_aliases")
    )


def score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    requests_path: str | None = None,
    features_path: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Return Win, Non-Win or an error for each request, and write the result to ``answers``.

    If ``model_path`` is not set, the fixed-hyperparameter forest is first trained and saved in the output directory.
    """
    out = OutputFolder(spark, output_dir)
    model_table = load_model_table(spark, data_dir, features_path)
    if model_path is None:
        _, model = _train_and_reload(model_table, out.path("fixed_forest"))
    else:
        model = load_model(spark, model_path)
    requests = _load_requests(spark, data_dir, requests_path)
    return out.write(
        "answers", answer_requests(requests, build_fixture_index(model_table), model)
    )


def model_roundtrip(
    spark: SparkSession,
    data_dir: str,
    *,
    features_path: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Compare each fixture's prediction before and after saving and reloading the model.

    Trains the fixed-hyperparameter forest and saves it to ``model_path``.
    """
    model_table = load_model_table(spark, data_dir, features_path)
    fitted_model, loaded_model = _train_and_reload(
        model_table, model_path or OutputFolder(spark).path("fixed_forest")
    )
    scored = with_prediction(
        with_prediction(model_table, fitted_model), loaded_model, "predicted_loaded"
    )
    predictions_match = col("predicted") == col("predicted_loaded")
    return scored.select(
        *MATCH_KEY,
        LABEL,
        "predicted",
        "predicted_loaded",
        predictions_match.alias("agree"),
    )


def _predict_unplayed(model_table: DataFrame, model: Ensemble | None) -> DataFrame:
    """Return unplayed fixtures with their ``predictors`` and ``prediction``, or no rows if ``model`` is None."""
    scored = with_prediction(
        model_table.filter(~is_played() & lit(model is not None)), model
    )
    predictors = array(*[col(name).cast("double") for name in PREDICTORS]).alias(
        "predictors"
    )
    prediction = format_prediction(col("predicted")).alias("prediction")
    return scored.select(*MATCH_KEY, "opponent", "round_no", predictors, prediction)


def predict_unplayed_fixtures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    features_path: str | None = None,
) -> DataFrame:
    """Train on played fixtures and predict those without a result.

    Writes ``unplayed_predictions``, the ``forecast_forest`` model, and finally the ``forecast.json`` completion marker.
    """
    out = OutputFolder(spark, output_dir)
    model_table = load_model_table(spark, data_dir, features_path)
    files.write_json(spark, out.path("forecast.json"), None)
    model = save_fixed_forest(
        model_table.filter(is_played()), out.path("forecast_forest")
    )
    predictions = out.write(
        "unplayed_predictions", _predict_unplayed(model_table, model).drop("predictors")
    )
    files.write_json(spark, out.path("forecast.json"), {"trained": model is not None})
    return predictions


def refresh_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    updates_path: str | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Ingest new scrapes after a match day and rescore the remaining fixtures with updated form features.

    The model and ``previous_prediction`` values come from the ``predict_unplayed_fixtures`` run in the output
    directory. If there is no such run, that job runs first, before any updates are read. No other training takes
    place. Writes ``current_predictions`` and the outputs of ``refresh_match_features``.
    """
    out = OutputFolder(spark, output_dir)
    if files.read_json(spark, out.path("forecast.json")) is None:
        features_path = initialize_stored_features(data_dir, out, shards)
        predict_unplayed_fixtures(
            spark, data_dir, out.folder, features_path=features_path
        )
    is_trained = files.read_json(spark, out.path("forecast.json"))["trained"]
    model = load_model(spark, out.path("forecast_forest")) if is_trained else None

    model_table = refresh_match_features(
        spark, data_dir, out.folder, updates_path=updates_path, shards=shards
    )
    current = _predict_unplayed(model_table, model)
    join_keys = [*MATCH_KEY, "opponent"]
    previous = out.read("unplayed_predictions").select(
        *join_keys, col("prediction").alias("previous_prediction")
    )
    joined = current.join(previous, join_keys, "left").select(
        *current.columns, "previous_prediction"
    )
    return out.write("current_predictions", joined)


def settle_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    predictions_path: str | None = None,
    updates_path: str | None = None,
) -> DataFrame:
    """Evaluate predictions against the actual results from later scrapes.

    Reads the output of ``predict_unplayed_fixtures`` from ``predictions_path``. If no path is given, that job runs
    first, before any updates are read. ``correct`` is null for fixtures that still have no result. Writes
    ``settled_predictions``, their metrics as ``settled_scores``, and the outputs of ``upsert_match_log``.
    """
    out = OutputFolder(spark, output_dir)
    if predictions_path is None:
        predict_unplayed_fixtures(spark, data_dir, out.folder)
    table_name = "unplayed_predictions"
    predictions = read_table(
        spark, data_dir, table_name, predictions_path or out.table_path(table_name)
    )

    join_keys = [*MATCH_KEY, "opponent"]
    log = upsert_match_log(spark, data_dir, out.folder, updates_path=updates_path)
    # Few log rows have a prediction, so prefilter the log to avoid shuffling the rest.
    results, _ = sieve(
        log.select(*join_keys, "match_result"), predictions.select(join_keys)
    )
    actual = when(is_played(), format_prediction(win_label()))
    outcome_columns = {"actual": actual, "correct": col("prediction") == actual}
    evaluated = out.write(
        "settled_predictions",
        predictions.join(results, join_keys, "left").withColumns(outcome_columns),
    )

    def encode_label(column: str) -> Column:
        return (col(column) == format_prediction(lit(1))).cast("int")

    labels = evaluated.select(
        encode_label("actual").alias("actual"),
        encode_label("prediction").alias("predicted"),
    )
    out.write("settled_scores", summary_metrics(confusion_counts(labels)))
    return evaluated
