from __future__ import annotations

import pytest

from edgeloom.llm import blocks, jaccard


@pytest.fixture
def crowded(strained, monkeypatch):
    """Return a session with size limits lowered so that a small corpus spans many blocks and tiles."""
    monkeypatch.setattr(blocks, "MAX_BLOCK_BYTES", 8000)
    monkeypatch.setattr(blocks, "MIN_BLOCK_BYTES", 100)
    monkeypatch.setattr(jaccard, "TILE_GROUPS", 3)
    return strained
