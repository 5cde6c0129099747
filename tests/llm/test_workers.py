import platform
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tradesieve.llm.workers import with_memory_release


def resident_megabytes() -> float:
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        / 1000
    )


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc",
    reason="other C libraries cannot be asked to release memory",
)
def test_task_releases_free_memory_from_fragmented_heap():
    retained_arrays, rss_samples_mb = [], []

    def fragment_heap(batches):
        retained_arrays.extend([np.ones(50_000, np.uint8) for _ in range(2000)][::-100])
        rss_samples_mb.append(resident_megabytes())
        yield from batches

    batch = pa.record_batch({"value": [1]})
    assert list(with_memory_release(fragment_heap)(iter([batch]))) == [batch]
    assert resident_megabytes() < rss_samples_mb[0] - 50
