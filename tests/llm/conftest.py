"""Fixtures that lower size thresholds so that small corpora exercise the large-corpus code paths."""

import pytest

from reelcare.llm import blocks, tally


@pytest.fixture
def many_blocks(monkeypatch, everything_is_large):
    monkeypatch.setattr(blocks, "BLOCK_DOCUMENTS", 7)
    monkeypatch.setattr(blocks, "SLICE_BYTES", 700)


@pytest.fixture
def relayed_tallies(monkeypatch):
    monkeypatch.setattr(tally, "FAN_OUT_BITS", 1)
