"""Versioned Parquet tables with exactly-once writes per load ID.

Each load is written to a hidden staging directory and committed with a single rename as
``<table>/version=<n>/load=<load_id>``. Readers therefore never see a partial load, and repeating a
load is a no-op. Files are never overwritten or deleted. Like Spark's streaming checkpoints, this
requires a file system with atomic renames and a single writer per table at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, collect_set, concat_ws, desc, row_number
from pyspark.sql.types import StructType

from tidewatch.functions.times import HOUR, time_bucket_index, to_utc_date
from tidewatch.locations import Location

VERSION_COL = "version"
LOAD_COL = "load"

# Sidecar files stored with each load's data. Parquet readers ignore them.
METADATA_FILE = "_note.json"
VERSIONS_FILE = "_versions.json"


@dataclass(frozen=True)
class Parts:
    """Partition spec for a load's ``<name>=<value>`` directories. Cardinality must be low enough to list all values."""

    name: str
    value: Column

    @classmethod
    def days(cls, ts_col: str) -> Parts:
        return cls("event_day", to_utc_date(ts_col))

    @classmethod
    def hours(cls, ts_col: str) -> Parts:
        """Partition by hours since the epoch."""
        return cls("event_hour", time_bucket_index(ts_col, HOUR))

    def of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values in ``df``, for partition pruning."""
        return df.agg(collect_set(self.value.cast("string"))).first()[0]


class Table:
    """An append-only table readable by any Parquet reader. Partition directories appear as extra columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_spec: Parts | None = None,
    ) -> None:
        self.spark = spark
        self.location = Location(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.parts = partition_spec
        self._levels = {VERSION_COL: "integer", LOAD_COL: "string"} | (
            {partition_spec.name: "string"} if partition_spec else {}
        )
        if reserved := set(self._levels) & set(self.schema.names):
            raise ValueError(f"These column names are reserved: {sorted(reserved)}")
        self.location.make_folder()

    def latest_version(self) -> int:
        """Return the number of committed loads. Versions are contiguous, so a binary search avoids listing them."""
        upper_bound = 1
        while self._folder(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            upper_bound // 2,
            key=lambda version: not self._folder(version).exists(),
        )

    def has(self, load_id: str) -> bool:
        return self._version_of(load_id) is not None

    def write(
        self,
        df: DataFrame,
        load_id: str,
        *,
        regroup: bool = False,
        note: Mapping | None = None,
    ) -> None:
        """Append ``df`` as ``load_id``, unless that load is already committed.

        ``regroup`` first rebalances by the partition column, so unclustered input does not produce small files.
        ``note`` is a small metadata mapping committed atomically with the data.
        """
        if self.has(load_id):
            return
        df = df.select(*self.schema.names)
        writer = df.write
        if self.parts:
            df = df.withColumn(self.parts.name, self.parts.value)
            writer = (
                df.hint("rebalance", self.parts.name) if regroup else df
            ).write.partitionBy(self.parts.name)
        staging_dir = self.location / f"_staging/{uuid.uuid4().hex}"
        writer.parquet((staging_dir / f"{LOAD_COL}={load_id}").path)
        if note is not None:
            (staging_dir / METADATA_FILE).write_text(json.dumps(note))
        self._publish(staging_dir, load_id, self.latest_version() + 1)

    def note(self, version: int | None = None) -> dict:
        """Return the metadata for ``version`` (the latest by default), or an empty dict if there is none."""
        return self._small_file(
            self.latest_version() if version is None else version, METADATA_FILE
        )

    def read(
        self, partitions: Collection[str] | None = None, *, with_load: bool = False
    ) -> DataFrame:
        """Read the table, optionally limited to ``partitions``. ``with_load`` includes each row's load ID."""
        return self._current(self.stored_rows(partitions)).select(
            *self.schema.names, *([LOAD_COL] if with_load else [])
        )

    def read_load(self, load_id: str) -> DataFrame:
        """Read the rows written by ``load_id``."""
        if (version := self._version_of(load_id)) is None:
            raise KeyError(f"{self.location.path} has no load named {load_id!r}")
        return self.read_versions([version])

    def read_versions(self, versions: Collection[int]) -> DataFrame:
        """Read the rows written in the given versions."""
        return self._scan([self._folder(version) for version in versions]).select(
            *self.schema.names
        )

    def stored_rows(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the rows of all active loads, including the ``version`` and ``load`` columns."""
        df = self._scan([self.location])
        return (
            df
            if partitions is None
            else df.where(col(self.parts.name).isin(list(partitions)))
        )

    def _scan(self, directories: Sequence[Location]) -> DataFrame:
        schema = StructType(list(self.schema))
        for name, data_type in self._levels.items():
            schema.add(name, data_type)
        reader = self.spark.read.schema(schema).option("basePath", self.location.path)
        return reader.parquet(*(directory.path for directory in directories))

    def _publish(self, staging_dir: Location, load_id: str, version: int) -> None:
        (self._attempts(load_id) / str(version)).make_folder()
        staging_dir.rename_to(self._folder(version))

    def _folder(self, version: int) -> Location:
        return self.location / f"{VERSION_COL}={version}"

    def _small_file(self, version: int, filename: str) -> dict:
        file = self._folder(version) / filename
        return json.loads(file.read_text()) if file.exists() else {}

    def _attempts(self, load_id: str) -> Location:
        """Return the directory where a load records its target version before committing, for direct lookup."""
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", load_id):
            raise ValueError(
                f"A load's name is letters and digits, with '_', '.' or '-' after the first: {load_id!r}"
            )
        return self.location / f"_loads/{load_id}"

    def _version_of(self, load_id: str) -> int | None:
        attempted_versions = map(int, self._attempts(load_id).names())
        return next(
            (
                version
                for version in attempted_versions
                if (self._folder(version) / f"{LOAD_COL}={load_id}").exists()
            ),
            None,
        )

    def _current(self, df: DataFrame) -> DataFrame:
        return df


class KeyedTable(Table):
    """A merge-on-read table with one row per key, where :meth:`write` upserts. The key must determine the partition.

    Only changed rows are written, and reads return the latest row per key. A partition that spans
    ``compact_after`` versions is compacted into one, without reading or rewriting other partitions.
    """

    compact_after = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        partition_spec: Parts,
    ) -> None:
        super().__init__(spark, path, schema, partition_spec)
        self.key = list(key)

    def write(
        self,
        df: DataFrame,
        load_id: str,
        *,
        regroup: bool = False,
        note: Mapping | None = None,
    ) -> None:
        partitions_to_compact = [
            partition
            for partition, versions in self._versions_by_part().items()
            if len(versions) >= self.compact_after
        ]
        if partitions_to_compact and not self.has(load_id):
            super().write(
                self.read(partitions_to_compact),
                f"compaction-{self.latest_version() + 1}",
                regroup=True,
            )
        super().write(df, load_id, regroup=regroup, note=note)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the latest rows for ``keys``, scanning only their partitions."""
        candidates = self.stored_rows(
            self.parts.of(keys) if self.latest_version() else ()
        )
        return self._current(candidates.join(keys, self.key, "left_semi")).select(
            *self.schema.names
        )

    def stored_rows(self, partitions: Collection[str] | None = None) -> DataFrame:
        partition_versions = self._versions_by_part()
        selected_partitions = (
            partition_versions.keys()
            if partitions is None
            else partition_versions.keys() & partitions
        )
        scan_targets = {
            f"{version}/{partition}": version
            for partition in selected_partitions
            for version in partition_versions[partition]
        }
        df = self._scan(
            [self._folder(version) for version in set(scan_targets.values())]
        )
        return df.where(
            concat_ws("/", VERSION_COL, self.parts.name).isin(list(scan_targets))
        )

    def _versions_by_part(self) -> dict[str, list[int]]:
        return self._small_file(self.latest_version(), VERSIONS_FILE)

    def _publish(self, staging_dir: Location, load_id: str, version: int) -> None:
        partition_versions = self._versions_by_part()
        for dir_name in (staging_dir / f"{LOAD_COL}={load_id}").names():
            if partition := dir_name.partition("=")[2]:
                previous_versions = (
                    []
                    if load_id == f"compaction-{version}"
                    else partition_versions.get(partition, [])
                )
                partition_versions[partition] = [*previous_versions, version]
        (staging_dir / VERSIONS_FILE).write_text(json.dumps(partition_versions))
        super()._publish(staging_dir, load_id, version)

    def _current(self, df: DataFrame) -> DataFrame:
        if self.latest_version() < 2:
            return df
        version_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc(VERSION_COL))
        )
        return df.withColumn("_age", version_rank).where(col("_age") == 1)
