"""Jobs with several outputs deliver each row to the right one."""

from __future__ import annotations

import pytest
from tidepool.plans import  words
from tidepool.sources.topics import ArchiveReader


@pytest.fixture(scope="module")
def base(data_root) -> str:
    return f"{data_root}/sf0.001"


def test_published_lines_can_be_read_from_the_archive(spark, base, tmp_path):
    payload = words.queue_publish_lines(spark, base, archive=str(tmp_path))
    reader = ArchiveReader(str(tmp_path), latest=False)
    found = [v for s in reader.partitions({}, reader.latestOffset()) for b in reader.read(s) for v in zip(b["offset"].to_pylist(), b["value"].to_pylist())]
    assert sorted(found) == sorted(tuple(r) for r in payload.collect())
