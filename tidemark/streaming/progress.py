"""Records of what a stream has finished, kept beside its outputs.

A record is a small numbered file that appears in one step and never changes.
Each whole batch of a stream gets one, with the id of the checkpoint that the
batch belongs to.  Readers take only batches that have a record, so they see no
half-written ones.  A writer whose checkpoint is gone would start over and add
everything again; comparing the last record with the checkpoint shows that.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class LostProgress(RuntimeError):
    """The checkpoint that wrote an output is gone or is another one."""


class Records:
    """Records number 0, 1, 2, ... in a folder of any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder.rstrip("/")
        self._jvm = spark._jvm
        self._files = self._path(folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(name)

    def has(self, number: int) -> bool:
        return self._files.exists(self._path(f"{self.folder}/{number}"))

    def read(self, name: str) -> dict | None:
        """The JSON object in a file of the folder, or None if there is no such file."""
        path = self._path(f"{self.folder}/{name}")
        if not self._files.exists(path):
            return None
        stream = self._files.open(path)
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def last(self) -> int:
        """The highest number, or -1; numbers have no gaps, so a few look-ups find it."""
        if not self.has(0):
            return -1
        known, step = 0, 1
        while self.has(known + step):
            known, step = known + step, step * 2
        while step > 1:
            step //= 2
            if self.has(known + step):
                known += step
        return known

    def latest(self) -> dict | None:
        return self.read(str(self.last()))

    def add(self, number: int, record: dict) -> None:
        """Write a whole file under a name of its own, then give it its number."""
        draft = self._path(f"{self.folder}/draft-{uuid.uuid4().hex}")
        stream = self._files.create(draft)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        if not self._files.rename(draft, self._path(f"{self.folder}/{number}")):
            raise FileExistsError(f"{self.folder}/{number} was written by another job")


def checkpoint_id(spark: SparkSession, checkpoint: str) -> str | None:
    """The id that Spark gave the stream when it made the checkpoint."""
    found = Records(spark, checkpoint).read("metadata")
    return found and found["id"]


def is_lost(spark: SparkSession, progress: str, checkpoint: str) -> bool:
    """Whether an output has batches of which the checkpoint knows nothing."""
    records = Records(spark, progress)
    last = records.last()
    if last < 0:
        return False
    known = Records(spark, f"{checkpoint.rstrip('/')}/offsets")
    return records.read(str(last))["checkpoint"] != checkpoint_id(spark, checkpoint) or not known.has(last)


def recorded(write: Callable[[DataFrame, int], None], progress: str, checkpoint: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that records each whole batch, and leaves a recorded one as it is when it is replayed."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        records = Records(spark, progress)
        if not records.has(batch_id):
            write(batch, batch_id)
            records.add(batch_id, {"checkpoint": checkpoint_id(spark, checkpoint)})

    return run
