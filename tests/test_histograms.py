"""Tests for histogram-based forest training, on tables small enough to verify every count."""

import numpy as np
import pyarrow as pa
import pytest
from matchform.models import estimators, histograms
from matchform.models.estimators import TreeParams, fit
from matchform.models.histograms import BIN_CODES_COL
from tests.support import model_table

FOREST_PARAMS = TreeParams(n_estimators=20, max_depth=4, min_samples_split=5)


@pytest.fixture
def as_if_many(monkeypatch):
    monkeypatch.setattr(estimators, "ROWS_FOR_HISTOGRAMS", 1)
    monkeypatch.setattr(estimators, "training_set", None)


@pytest.mark.parametrize("level", [1, 6, 9])
def test_set_based_histograms_match_per_row_traversal(monkeypatch, level):
    rng = np.random.default_rng(level)
    bin_codes = (
        2 * rng.integers(32, size=(1001, 9)) + rng.integers(2, size=(1001, 1))
    ).astype(np.uint8)
    batch = pa.record_batch(
        {
            "draw": rng.integers(1 << 63, size=1001),
            BIN_CODES_COL: list(map(bytes, bin_codes)),
        }
    )
    splits = [
        rng.integers(n_choices, size=(3, 1 << level), dtype=np.uint8)
        for n_choices in (9, 32)
    ]
    set_based_histograms = list(
        histograms._build_histograms(*splits, 1, level, 3, [batch])
    )
    monkeypatch.setattr(histograms, "_LEVELS_BY_SETS", 0)
    assert set_based_histograms == list(
        histograms._build_histograms(*splits, 1, level, 3, [batch])
    )
