import pytest

from logstrata.llm import banding, union_find, verification


@pytest.fixture
def tiny_tasks(as_if_huge, monkeypatch) -> None:
    """Lower per-task limits so that small groups exercise the code paths for oversized groups."""
    monkeypatch.setattr(banding, "MEMBERS_PER_LANE", 32)
    monkeypatch.setattr(verification, "SHINGLES_PER_BLOCK", 10_000)
    monkeypatch.setattr(verification, "CROWDED_BLOCKS", 2)
    monkeypatch.setattr(union_find, "LINKS_PER_TASK", 100)
