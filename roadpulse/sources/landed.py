"""Landed rows as a replayable stream: served by the minute of their time column, from a chosen start.

A stream's position is a minute, whatever files the rows lie in. So a folder of Parquet files, or one file, replays in
order of time without regard to file names and dates, in micro-batches of so many minutes, and a job can start at the
beginning, at the end or at an instant. Row groups outside a micro-batch's minutes are not read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema

MINUTE_US = 60_000_000
BATCH_ROWS = 10_000
TIME = pa.timestamp("us", "UTC")


def minute_of(instant: dt.datetime) -> int:
    """Minutes since the epoch; an instant without a zone is UTC."""
    instant = instant if instant.tzinfo else instant.replace(tzinfo=dt.timezone.utc)
    return (instant - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(minutes=1)


def start_minute(start: str, first: int, after_last: int) -> int:
    """Where a new stream starts: `earliest`, `latest`, or with the minute of an ISO instant."""
    if start == "earliest":
        return first
    return after_last if start == "latest" else minute_of(dt.datetime.fromisoformat(start))


@dataclass
class RowGroup(InputPartition):
    """Rows of one row group; as an input partition, those of the minutes from `first` up to `last`."""

    path: str
    number: int
    first: int
    last: int


def _times(column: pa.ChunkedArray | pa.Array):
    return column.cast(TIME, safe=False)


class MinuteReader(DataSourceStreamReader):
    """Serves whole minutes; its offsets are `{"minute": m}`, all minutes before m being served."""

    def __init__(self, options: dict[str, str], schema: T.StructType):
        self.schema = to_arrow_schema(schema, timestamp_utc=True)
        self.time = options["time"]
        path = options["path"]
        self.files, self.root = fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (
            fs.LocalFileSystem(), path)
        self.root = self.root.rstrip("/")
        self.start = options.get("start", "earliest")
        self.per_batch = int(options["minutes"]) if options.get("minutes") else None
        self.delay = int(options.get("delay", 0))
        self.groups: dict[str, list[RowGroup]] = {}
        self.position: int | None = None

    def _row_groups(self, path: str) -> list[RowGroup]:
        """The file's row groups with their minutes, from its footer or, where that lacks them, from the times."""
        found = []
        with self.files.open_input_file(path) as source:
            file = pq.ParquetFile(source)
            for number in range(file.num_row_groups):
                group = file.metadata.row_group(number)
                column = next(c for c in map(group.column, range(group.num_columns)) if c.path_in_schema == self.time)
                if column.statistics and column.statistics.has_min_max:
                    low, high = column.statistics.min, column.statistics.max
                else:
                    ends = pc.min_max(_times(file.read_row_group(number, [self.time]).column(0))).as_py()
                    low, high = ends["min"], ends["max"]
                if low is not None:
                    found.append(RowGroup(path, number, minute_of(low), minute_of(high)))
        return found

    def _look(self) -> list[RowGroup]:
        """All row groups. Files are read once; a new file must not hold minutes that were served without it."""
        info = self.files.get_file_info(self.root)
        listed = [info] if info.is_file else self.files.get_file_info(fs.FileSelector(self.root, recursive=True, allow_not_found=True))
        known = bool(self.groups)
        for file in listed:
            # As for Spark's own readers, names that start with _ or . are hidden, folders included.
            hidden = any(name[0] in "._" for name in file.path[len(self.root) :].split("/") if name)
            if file.is_file and file.path not in self.groups and file.path.endswith(".parquet") and not hidden:
                groups = self._row_groups(file.path)
                if known and self.position is not None and any(g.first < self.position for g in groups):
                    raise ValueError(f"{file.path} landed after its minutes were served; serve them later with a longer delay")
                self.groups[file.path] = groups
        return [g for groups in self.groups.values() for g in groups]

    def initialOffset(self) -> dict:
        groups = self._look()
        first, after_last = (min(g.first for g in groups), max(g.last for g in groups) + 1) if groups else (0, 0)
        self.position = start_minute(self.start, first, after_last)
        return {"minute": self.position}

    def latestOffset(self) -> dict:
        if self.position is None:
            self.initialOffset()
        ahead = [g for g in self._look() if g.last >= self.position]
        end = max((g.last for g in ahead), default=self.position) + 1 - self.delay if ahead else self.position
        if ahead and self.per_batch:  # from the next minute that has messages
            end = min(end, max(self.position, min(g.first for g in ahead)) + self.per_batch)
        return {"minute": max(end, self.position)}

    def partitions(self, start: dict, end: dict) -> list[RowGroup]:
        self.position = end["minute"]
        return [
            RowGroup(g.path, g.number, start["minute"], end["minute"]) for g in self._look()
            if g.first < end["minute"] and g.last >= start["minute"]
        ]

    def read(self, partition: RowGroup) -> Iterator[pa.RecordBatch]:
        low, high = (pa.scalar(m * MINUTE_US, pa.int64()).cast(TIME) for m in (partition.first, partition.last))
        with self.files.open_input_file(partition.path) as source:
            for batch in pq.ParquetFile(source).iter_batches(BATCH_ROWS, [partition.number], self.schema.names):
                times = _times(batch.column(self.time))
                served = batch.filter(pc.and_(pc.greater_equal(times, low), pc.less(times, high)))
                if served.num_rows:
                    yield pa.RecordBatch.from_arrays(
                        [served.column(f.name).cast(f.type, safe=False) for f in self.schema], schema=self.schema)


class LandedRows(DataSource):
    """Parquet files as a stream of the given schema.

    Options: path (a file or folder); time (the column that orders the rows; rows without a time are never served);
    start (earliest, latest or an ISO instant; only a new stream looks at it); minutes (most of a micro-batch);
    delay (minutes that rows may take to land: the newest ones wait that long).
    """

    @classmethod
    def name(cls) -> str:
        return "landed_rows"

    def streamReader(self, schema: T.StructType) -> MinuteReader:
        return MinuteReader(self.options, schema)
