"""Fixtures that make small corpora exercise the code paths used for large ones."""

import pytest

from bondrecon.llm.suffix_dedup import blocks
from bondrecon.llm.support import frames, packets, superkmers


@pytest.fixture
def tiny_buckets(monkeypatch):
    """Force many batches and blocks, hot minimizers, and multi-step, multi-chunk buckets."""
    monkeypatch.setattr(frames, "BATCH_BYTES", 2000)
    monkeypatch.setattr(packets, "BUCKET_SIZE", 500)
    monkeypatch.setattr(packets, "CHUNK_SIZE", 150)
    monkeypatch.setattr(packets, "FAN_OUT", 4)
    monkeypatch.setattr(superkmers, "_SAMPLE_STEP", 2)
    monkeypatch.setattr(blocks, "_BLOCK_BYTES", 2500)
    monkeypatch.setattr(blocks, "_REGION_STARTS", 150)
