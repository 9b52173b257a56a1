"""Fixtures that make a small corpus exercise the code paths used for a very large one."""

import pytest


@pytest.fixture
def several_shuffles(monkeypatch):
    """Force many chunks and more fingerprint buckets than the fan-out limit of a single shuffle."""
    monkeypatch.setattr("shutterwatch.llm.words.CHUNK_BYTES", 200)
    monkeypatch.setattr("shutterwatch.llm.exchange.BUCKET_ENTRIES", 30)
    monkeypatch.setattr("shutterwatch.llm.exchange.MAX_FAN_OUT", 5)
