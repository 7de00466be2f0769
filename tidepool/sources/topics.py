"""Archived message topics as a stream with offsets.

A topic's archive is a folder of Parquet files, ``partition`` by ``partition``, as a topic is copied to
shared storage. :class:`TopicArchive` reads it like a live topic: the position in every partition is part of
the query's checkpoint, so a query that was stopped goes on with the next message. A live topic gives the
same columns through :func:`tidepool.streaming.jobs.kafka_stream`.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

MESSAGES = "partition int, offset bigint, value string"
#: Messages of one partition that a task reads at most; a busy partition is read by many tasks.
MESSAGES_PER_TASK = 1 << 20


@dataclass(frozen=True)
class Segment:
    """One file of the archive and the offsets that it holds."""

    path: str
    partition: int
    first: int
    last: int


@dataclass
class Stretch(InputPartition):
    """Offsets from ``start`` up to ``end`` of a partition, and the files that hold them."""

    partition: int
    start: int
    end: int
    paths: list[str]


def file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a path or address, and the path there."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(path) if "://" in path else (pyarrow.fs.LocalFileSystem(), path)


class ArchiveReader(DataSourceStreamReader):
    """Offsets are the next message to read, by partition."""

    def __init__(self, path: str, latest: bool) -> None:
        self.path, self.latest = path, latest

    def _segments(self) -> list[Segment]:
        """The files of all finished writes, with the offsets that their footers state."""
        system, root = file_system(self.path)
        files = [f.path for f in system.get_file_info(pyarrow.fs.FileSelector(root, recursive=True, allow_not_found=True)) if f.is_file]
        finished = {f.rsplit("/", 1)[0] for f in files if f.endswith("/_SUCCESS")}
        segments = []
        for path in files:
            write, _, rest = path.rpartition("/partition=")
            if write in finished and path.endswith(".parquet"):
                footer = pq.read_metadata(path, filesystem=system)
                column = footer.schema.names.index("offset")
                ranges = [footer.row_group(i).column(column).statistics for i in range(footer.num_row_groups)]
                if ranges:
                    segments.append(Segment(path, int(rest.split("/")[0]), min(r.min for r in ranges), max(r.max for r in ranges)))
        return segments

    def _ends(self) -> dict[str, int]:
        ends: dict[str, int] = {}
        for segment in self._segments():
            ends[str(segment.partition)] = max(ends.get(str(segment.partition), 0), segment.last + 1)
        return ends

    def initialOffset(self) -> dict:
        return self._ends() if self.latest else {}

    def latestOffset(self) -> dict:
        return self._ends()

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        stretches, segments = [], self._segments()
        for partition, last in end.items():
            for at in range(start.get(partition, 0), last, MESSAGES_PER_TASK):
                to = min(last, at + MESSAGES_PER_TASK)
                paths = [s.path for s in segments if s.partition == int(partition) and s.first < to and s.last >= at]
                if paths:
                    stretches.append(Stretch(int(partition), at, to, paths))
        return stretches

    def read(self, partition: Stretch) -> Iterator[pa.RecordBatch]:
        system, _ = file_system(self.path)
        for path in partition.paths:
            with system.open_input_file(path) as file:
                for batch in pq.ParquetFile(file).iter_batches(columns=["offset", "value"]):
                    offset = batch.column("offset")
                    batch = batch.filter(pc.and_(pc.greater_equal(offset, partition.start), pc.less(offset, partition.end)))
                    if len(batch):
                        number = pa.array([partition.partition] * len(batch), pa.int32())
                        yield pa.RecordBatch.from_arrays([number, batch.column("offset"), batch.column("value").cast(pa.string())], ["partition", "offset", "value"])


class TopicArchive(DataSource):
    """Stream source ``topic_archive``; option ``startingOffsets`` is ``earliest`` or ``latest``."""

    @classmethod
    def name(cls) -> str:
        return "topic_archive"

    def schema(self) -> str:
        return MESSAGES

    def streamReader(self, schema) -> ArchiveReader:
        return ArchiveReader(self.options["path"], self.options.get("startingOffsets", "earliest") == "latest")


def archive_messages(messages: DataFrame, path: str) -> None:
    """Add ``messages`` (:data:`MESSAGES`) to the archive under ``path``; they can be read once all are written."""
    ordered = messages.repartitionByRange("partition", "offset").sortWithinPartitions("partition", "offset")
    ordered.write.partitionBy("partition").parquet(f"{path}/{uuid.uuid4().hex}")


def topic_stream(spark: SparkSession, path: str, starting: str = "earliest") -> DataFrame:
    """The messages of an archived topic as an unbounded stream of :data:`MESSAGES`."""
    spark.dataSource.register(TopicArchive)
    return spark.readStream.format("topic_archive").option("startingOffsets", starting).load(path)
