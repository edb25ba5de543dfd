"""Decisions before loading: what blocks an upload or a batch, and which payouts change."""

from __future__ import annotations

import pytest

from tierline.plans import history


def test_saving_the_status_grid_needs_confirmation(spark, sf0001, tmp_path):
    with pytest.raises(ValueError, match="confirmed"):
        history.save_upload_status(spark, sf0001, out=str(tmp_path / "grid"))
    saved = history.save_upload_status(spark, sf0001, out=str(tmp_path / "grid"), confirmed=True)
    assert sorted(map(str, saved.collect())) == sorted(map(str, history.save_upload_status(spark, sf0001).collect()))
