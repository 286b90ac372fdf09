"""What a table's readers see: numbered entries in a folder beside its data.

A job writes its files first and then one small entry that names them.  The
newest entry counts, so readers see a table as it was before the job or after
it, never in between, and files of a job that stopped half-way stay unseen.
Entries are never changed.  One job at a time may write to a table.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

FOLDER = "_journal"


class Journal:
    """Entries of the table, or group of tables, in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self.folder = f"{path.rstrip('/')}/{FOLDER}"
        self._fs = self._path(self.folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _numbers(self) -> list[int]:
        if not self._fs.exists(self._path(self.folder)):
            return []
        names = [f.getPath().getName() for f in self._fs.listStatus(self._path(self.folder))]
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())

    def _read(self, number: int) -> dict:
        stream = self._fs.open(self._path(f"{self.folder}/{number:012d}.json"))
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def last(self) -> dict:
        """The newest entry, empty if there is none."""
        numbers = self._numbers()
        return self._read(numbers[-1]) if numbers else {}

    def since(self, number: int) -> tuple[int, list[dict]]:
        """The newest entry's number (0: none yet), and the entries after ``number``."""
        numbers = self._numbers()
        return (numbers[-1] if numbers else 0), [self._read(n) for n in numbers if n > number]

    def add(self, entry: dict) -> None:
        """Write the next entry; it appears whole, by a rename."""
        numbers = self._numbers()
        final = self._path(f"{self.folder}/{(numbers[-1] if numbers else 0) + 1:012d}.json")
        draft = self._path(f"{self.folder}/.{uuid.uuid4().hex}")
        stream = self._fs.create(draft, False)
        try:
            stream.write(json.dumps(entry).encode())
        finally:
            stream.close()
        if self._fs.exists(final) or not self._fs.rename(draft, final):
            raise RuntimeError(f"another job wrote {final} at the same time")
