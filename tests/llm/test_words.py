import pyarrow as pa

from revcycle.llm import words


def test_slices_hold_all_rows_in_order(monkeypatch):
    monkeypatch.setattr(words, "MAX_SLICE_BYTES", 5)
    texts = ["abc", None, "défg", "", "xy", "longer than a slice", None]
    batch = pa.RecordBatch.from_arrays([pa.array(range(7)), pa.array(texts)], names=["key", "text"])
    parts = [part.to_pydict() for part in words.sliced(iter([batch, batch.slice(2, 2), batch.slice(0, 0)]), 1)]
    assert [part["key"] for part in parts] == [[0, 1], [2, 3], [4], [5], [6], [2, 3]]
    assert sum((part["text"] for part in parts), []) == texts + texts[2:4]


def test_finding_slices_copies_no_text():
    texts = pa.array([None] + ["some words " * 1000] * 1000)
    usual = pa.default_memory_pool()
    watched = pa.proxy_memory_pool(usual)
    pa.set_memory_pool(watched)
    try:
        assert len(list(words.slices(texts))) > 5
        assert watched.max_memory() < texts.nbytes / 10
    finally:
        pa.set_memory_pool(usual)
