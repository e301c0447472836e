"""Test that batched random forest voting matches MLlib exactly."""

import math

import numpy as np
import pyarrow as pa
import pytest
from matchform.models import blocks, voting
from matchform.models.estimators import fit
from tests.support import model_table


def test_iter_chunks_preserves_row_order_and_bounds_chunk_size(monkeypatch):
    monkeypatch.setattr(voting, "_ROWS_AT_ONCE", 10)
    rows = pa.array([[float(i), 0.5] for i in range(50)])
    chunks = list(
        voting._iter_chunks(
            [rows[:3], rows[3:3], rows[3:9], rows[9:47], rows[47:49], rows[49:]], 2
        )
    )
    assert [chunk.shape[1] for chunk in chunks] == [19, 10, 10, 10, 1]
    assert np.hstack(chunks).T.tolist() == rows.to_pylist()
