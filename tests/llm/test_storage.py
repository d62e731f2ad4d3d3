"""What operators keep in reused Python workers."""

from glyphgram.llm import storage


def test_a_worker_drops_what_other_operators_kept(monkeypatch):
    monkeypatch.setattr(storage, "_releases", [])
    monkeypatch.setattr(storage, "_working_for", [])
    words = storage.kept_for_operator({})
    storage.work_for("packing")
    words["word"] = b"ids"
    storage.work_for("packing")
    assert words
    storage.work_for("quality_rules")
    assert not words
