"""A versioned merge-on-read table with atomic commits and incremental upserts."""

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthscore.errors import UnreadableInputError
from hearthscore.operators.columns import union_by_name
from hearthscore.operators.joins import skew_join
from hearthscore.operators.key_filter import KeyFilter
from hearthscore.sources.journal import Journal

MAX_PATCHES = 8

_LAYER = "_layer"


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. ``tag`` identifies the delivery or batch that produced it.

    ``layers`` lists a base folder and its patches. A patch replaces all earlier rows that match it
    on ``keys``.
    """

    tag: str
    layers: Sequence[str]
    keys: Sequence[str] = ()


@dataclass(frozen=True)
class VersionedTable:
    """A table of immutable Parquet folders, with a journal that lists the folders of each version.

    Nothing is deleted automatically. Folders outside the current version can be removed once no
    reader is using them.
    """

    spark: SparkSession
    folder: str

    def current(self) -> TableVersion | None:
        """Return the latest committed version, if there is one."""
        entry = Journal(self.spark, self.folder).latest()
        return entry and TableVersion(**entry)

    def read(self, patched_as: str | None = None) -> DataFrame:
        """Read the current snapshot. A ``patched_as`` column flags the latest patch's rows."""
        version = self._required()
        df = self._resolve(version)
        if patched_as:
            df = df.withColumn(
                patched_as, F.col(_LAYER) == max(len(version.layers) - 1, 1)
            )
        return df.drop(_LAYER)

    def read_keys(self, key_filter: KeyFilter) -> DataFrame:
        """Read the current rows that pass ``key_filter``, filtering before any shuffle."""
        return self._resolve(self._required(), key_filter).drop(_LAYER)

    def publish(self, rows: DataFrame, tag: str = "full") -> None:
        """Overwrite the table by committing ``rows`` as a new snapshot."""
        self._commit(TableVersion(tag, [self._write(rows)]))

    def patch(self, rows: DataFrame, keys: Sequence[str], tag: str) -> None:
        """Upsert ``rows`` as a new patch that replaces all stored rows with matching ``keys``.

        Keys must not be null, and all patches must use the same key columns.
        """
        version = self._required()
        if version.keys and list(version.keys) != list(keys):
            raise ValueError(f"{self.folder} is keyed by {version.keys}, not by {keys}")
        layers = (
            self._compact(version)
            if len(version.layers) > MAX_PATCHES
            else version.layers
        )
        self._commit(TableVersion(tag, [*layers, self._write(rows)], keys))

    def _compact(self, version: TableVersion) -> list[str]:
        """Compact the patches, including the base once they reach half its row count."""
        base, *patches = version.layers
        retained = (
            [base]
            if 2 * self._load(*patches).count() < self._load(base).count()
            else []
        )
        merged_df = self._resolve(
            replace(version, layers=version.layers[len(retained) :])
        )
        return [*retained, self._write(merged_df.drop(_LAYER))]

    def _resolve(
        self, version: TableVersion, key_filter: KeyFilter | None = None
    ) -> DataFrame:
        layers = [
            (key_filter.narrow(df) if key_filter else df).withColumn(
                _LAYER, F.lit(index)
            )
            for index, df in enumerate(map(self._load, version.layers))
        ]
        if len(layers) == 1:
            return layers[0]
        earlier_layers = F.explode(F.sequence(F.lit(0), F.max(_LAYER) - 1)).alias(
            _LAYER
        )
        superseded_df = (
            union_by_name(layers[1:]).groupBy(*version.keys).agg(earlier_layers)
        )
        retained_df = skew_join(
            union_by_name(layers[:-1]),
            superseded_df,
            [*version.keys, _LAYER],
            "left_anti",
        )
        return union_by_name([layers[-1], retained_df])

    def _required(self) -> TableVersion:
        if version := self.current():
            return version
        raise UnreadableInputError(f"Nothing has been stored in {self.folder} yet")

    def _load(self, *layer_names: str) -> DataFrame:
        return self.spark.read.parquet(
            *(f"{self.folder}/{name}" for name in layer_names)
        )

    def _write(self, rows: DataFrame) -> str:
        layer_name = f"rows-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.folder}/{layer_name}")
        return layer_name

    def _commit(self, version: TableVersion) -> None:
        Journal(self.spark, self.folder).append(asdict(version))
