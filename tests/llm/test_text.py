"""Handing batches of texts to Python."""

import pyarrow as pa

from martsmith.llm import text


def test_portions_hold_few_rows_and_lose_none():
    batches = [pa.array([f"text {i}" for i in range(1001)]), pa.array([], pa.string()), pa.array([None, "end"])]
    found = list(text.portions(iter(batches)))
    assert max(map(len, found)) <= text.PORTION
    assert [x for part in found for x in part.to_pylist()] == [x for batch in batches for x in batch.to_pylist()]
