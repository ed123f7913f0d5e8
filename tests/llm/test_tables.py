"""Workers must not keep the memory of tasks that have ended."""

import re
from pathlib import Path

import pyarrow as pa

from roadpulse.llm.tables import sparing


def megabytes():
    return int(re.search(r"\nAnonymous:\s+(\d+)", Path("/proc/self/smaps_rollup").read_text())[1]) / 1024


def test_memory_is_given_back_when_a_task_ends():
    kept = []

    def run(batches):
        # What stays lies between what is freed, as in a worker that has loaded modules meanwhile.
        texts = [bytes(2000) for _ in range(100_000)]
        kept.extend(texts[::1000])
        yield from batches

    before = megabytes()
    assert list(sparing(run)(iter([pa.record_batch({"a": [1]})]))) == [pa.record_batch({"a": [1]})]
    assert megabytes() - before < 40
