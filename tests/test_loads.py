"""Loads that can be stopped, retried and repeated: topics, day tables, databases, text folders."""

from __future__ import annotations

import uuid
from pathlib import Path

import pytest
from tidepool.sources import topics as archive
from tidepool.sources.daytable import load_days
from tidepool.sources.text import read_text_folder
from tidepool.streaming import jobs, topics

COUNTS = "item_id long, views long, last_ts long"


@pytest.fixture
def folder(spark, tmp_path) -> str:
    return str(tmp_path)


def messages(spark, rows):
    return spark.createDataFrame(rows, archive.MESSAGES)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_topic_is_read_once_over_restarts(spark, folder, monkeypatch):
    def consume() -> None:
        writer = topics.write_both(topics.order_messages, f"{folder}/orders", f"{folder}/rest")
        jobs.run_available(archive.topic_stream(spark, f"{folder}/topic"), writer, f"{folder}/checkpoint")

    # Made-up messages, some of them not in order.
    archive.archive_messages(messages(spark, [(0, 0, "7,create,,100"), (0, 1, "x,pay,t1,5"), (1, 0, "8,pay,T é,-3")]), f"{folder}/topic")
    consume()
    consume()
    later = [(0, 2, "7,pay,a"), (0, 3, None), (0, 4, "9,pay,t,1.5"), (1, 1, "8,pay,t2,4"), (2, 0, "1,create,,99999999999999999999"), (2, 1, "2,,,6")]
    archive.archive_messages(messages(spark, later), f"{folder}/topic")
    # A write that has not finished is not read.
    unfinished = Path(folder, "topic", "unfinished", "partition=0")
    unfinished.mkdir(parents=True)
    (unfinished / "part.parquet").write_bytes(b"half")
    consume()
    orders = rows_of(spark.read.parquet(f"{folder}/orders").drop("batch_id"))
    assert orders == [(0, 0, 7, "create", "", 100), (1, 0, 8, "pay", "T é", -3), (1, 1, 8, "pay", "t2", 4), (2, 1, 2, "", "", 6)]
    rest = {(r["partition"], r["offset"]): r["reason"] for r in spark.read.parquet(f"{folder}/rest").collect()}
    assert rest == {(0, 1): "bad_order_id", (0, 2): "field_count", (0, 3): "no_value", (0, 4): "bad_ts", (2, 0): "bad_ts"}


def test_busy_partition_is_read_by_several_tasks(spark, folder, monkeypatch):
    monkeypatch.setattr(archive, "MESSAGES_PER_TASK", 10)
    archive.archive_messages(spark.range(35).selectExpr("0 as partition", "id as offset", "cast(id as string) as value"), folder)
    reader = archive.ArchiveReader(folder, latest=False)
    stretches = reader.partitions({"0": 3}, {"0": 35})
    assert len(stretches) == 4
    assert [v for s in stretches for b in reader.read(s) for v in b.column("offset").to_pylist()] == list(range(3, 35))
    assert reader.initialOffset() == {} and archive.ArchiveReader(folder, latest=True).initialOffset() == {"0": 35}


def test_day_table_takes_each_row_once(spark, folder):
    def load(rows):
        return rows_of(load_days(spark.createDataFrame(rows, "seq long, ts long, category_id int"), f"{folder}/days").select("seq", "ts", "category_id"))

    first = [(1, 10, None), (2, 86_399, 5), (2, 86_399, 5), (3, 86_400, 6)]
    assert load(first) == sorted(set(first), key=repr)
    files = set(Path(folder, "days").rglob("*.parquet"))
    assert load(first) == sorted(set(first), key=repr)
    late = [(3, 86_400, 6), (4, 20, 7), (5, -1, 8)]
    assert load(late) == sorted(set(first + late), key=repr)
    assert files <= set(Path(folder, "days").rglob("*.parquet"))
    assert {p.name for p in Path(folder, "days").glob("day=*")} == {"day=1969-12-31", "day=1970-01-01", "day=1970-01-02"}


def test_only_line_feeds_end_lines(spark, folder):
    path = Path(folder, f"texts-{uuid.uuid4().hex}")
    path.mkdir()
    (path / "a b+c.txt").write_bytes("one\r\n two\t\n\n\rx\ry\r\r\nend \u0085 é".encode())
    (path / "empty.txt").write_bytes(b"")
    assert rows_of(read_text_folder(spark, str(path))) == sorted((("a b+c.txt", x) for x in ("one", " two\t", "", "\rx\ry\r", "end \u0085 é")), key=repr)
