"""An append-only commit log whose latest entry describes a directory's current contents."""

from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import SparkSession

from hearthscore.sources.files import exists, read_json_file, write_json_atomic


@dataclass(frozen=True)
class Journal:
    """A commit log in ``folder/_journal``, with entries numbered consecutively from 1.

    New data is written alongside the old and becomes current when its entry is committed, so a
    crash always leaves one of the two versions active. Assumes a single writer at a time, and
    entries must never be deleted.
    """

    spark: SparkSession
    folder: str

    def latest(self) -> dict | None:
        """Return the latest entry, or None if the journal is empty."""
        return read_json_file(self.spark, self._path(self._count()))

    def append(self, entry: dict) -> None:
        """Commit ``entry`` under the next sequence number."""
        write_json_atomic(self.spark, self._path(self._count() + 1), entry)

    def _count(self) -> int:
        """Find the last sequence number by exponential search, avoiding a directory listing."""

        def is_missing(number: int) -> bool:
            return not exists(self.spark, self._path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def _path(self, number: int) -> str:
        return f"{self.folder}/_journal/{number:010d}.json"
