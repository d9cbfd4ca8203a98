"""File-based streaming message source for tests."""

from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from footfall.sources.datasets import SCHEMAS, stream_parquet
from tests.building import make_arrow_table, at, serialize_event


class MessageFileSource:
    """Streaming source backed by a directory. Each :meth:`send` call writes one Parquet file of messages."""

    def __init__(self, spark: SparkSession, folder: Path):
        self._spark = spark
        self._offsets = count()
        self.folder = folder / "inbox"
        self.folder.mkdir()

    def stream(self) -> DataFrame:
        return stream_parquet(self._spark, str(self.folder), SCHEMAS["click_messages"])

    def send(self, *events: tuple | bytes, arrival: str = "10:05:00") -> None:
        payloads = [
            event if isinstance(event, bytes) else serialize_event(event)
            for event in events
        ]
        messages = [(next(self._offsets), at(arrival), payload) for payload in payloads]
        pq.write_table(
            make_arrow_table("click_messages", messages), self.folder / "_arriving"
        )
        (self.folder / "_arriving").rename(self.folder / f"{messages[0][0]}.parquet")
