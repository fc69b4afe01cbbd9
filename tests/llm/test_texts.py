import pyarrow as pa

from marketlens.llm.texts import in_slices


def test_slices_hold_every_row_and_leave_no_memory(monkeypatch):
    given_back = []

    class Pool:
        def release_unused(self):
            given_back.append(pa.total_allocated_bytes())

    monkeypatch.setattr(pa, "default_memory_pool", Pool)
    before = pa.total_allocated_bytes()

    def sizes(parts):
        for part in parts:
            yield part.num_rows, part.column(0)[0].as_py()

    batches = (pa.RecordBatch.from_arrays([pa.array(range(first, first + n))], names=["id"]) for first, n in ((0, 600), (600, 0), (600, 5)))
    assert list(in_slices(sizes)(batches)) == [(256, 0), (256, 256), (88, 512), (5, 600)]
    assert len(given_back) == 4 and given_back[-1] == before
