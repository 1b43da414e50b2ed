"""Token counts of flat files that the test writes itself."""

import random

import numpy as np
import pytest

from termweave.llm.token_files import count_tokens, arrow_address


@pytest.mark.parametrize("width", [2, 4])
def test_documents_across_blocks(spark, tmp_path, width):
    rnd = random.Random(width)
    want, close = {}, 9
    for name, last in (("a", True), ("b", False), ("c", True)):
        sizes = [rnd.choice([0, 0, 1, 5, 40, 130]) for _ in range(60)] + [3]
        ids = [x for n in sizes for x in [rnd.randrange(10, 5000) for _ in range(n)] + [close]]
        want[name] = [(n, last or i < len(sizes) - 1) for i, n in enumerate(sizes)]
        (tmp_path / name).write_bytes(np.array(ids if last else ids[:-1], f"<u{width}").tobytes() + b"\x09" * (name == "c"))
    (tmp_path / "empty").write_bytes(b"")
    for block in (16, 1 << 20):
        rows = count_tokens(spark, str(tmp_path), close, width, block).orderBy("file", "document").collect()
        assert [r.file for r in rows] == [f for f in want for _ in want[f]]
        for name, sizes in want.items():
            own = [r for r in rows if r.file == name]
            assert [r.document for r in own] == list(range(len(sizes))) and [(r.n_tokens, r.closed) for r in own] == sizes
            assert [r.first_token for r in own] == [sum(n + 1 for n, _ in sizes[:i]) for i in range(len(sizes))]


def test_object_store_addresses():
    assert [arrow_address(p) for p in ("s3a://b/s3a://x", "s3n://b/k", "file:/a/s3a.bin")] == ["s3://b/s3a://x", "s3://b/k", "file:/a/s3a.bin"]
