"""Durable storage with writes that an interrupted job can safely retry.

Each write goes to its own directory and is committed by adding a marker file. Nothing is renamed or
overwritten, so readers never see a partial write, even on object stores. A writer can delete its own
writes on request; nothing else is ever deleted. A directory supports many readers but only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stargauge.files import Location
from stargauge.operators.grouping import (
    get_latest_records,
    semi_join_with_pushdown,
    semi_join,
)
from stargauge.workspace import materialize

_COMPLETION_MARKER = "_COMPLETE"
_MANIFEST_FILE = "_manifest.json"
_VERSION_COLUMN = "_version"

# Compaction rewrites the snapshot once its deltas reach this fraction of its size.
_COMPACTION_THRESHOLD = 0.25

# A Parquet page is the smallest unit that a scan can skip.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1000}


class TableMismatchError(ValueError):
    """Raised when the supplied keys, ordering column or schema do not match the table."""


class BatchToken(NamedTuple):
    """Idempotency token for a write: a sender ID and that sender's monotonically increasing batch number."""

    sender: str
    number: int


class PartitionStore:
    """A directory of named partitions, such as days or micro-batches, each committed at most once."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.spark = spark
        self.folder = base_dir.rstrip("/")
        self._staged_here: set[str] = set()

    def completed(self, names: str = "*") -> dict[str, str]:
        """Return the paths of committed partitions matching the glob ``names``, keyed and sorted by name."""
        markers = Location(self.spark, self.folder).glob(
            f"{names}/*/{_COMPLETION_MARKER}"
        )
        attempts = [marker.removesuffix(f"/{_COMPLETION_MARKER}") for marker in markers]
        return {attempt.split("/")[-2]: attempt for attempt in attempts}

    def stage(self, name: str, write_fn: Callable[[str], object]) -> str:
        """Call ``write_fn`` with a new directory for partition ``name`` and return its path without committing."""
        attempt = f"{self.folder}/{name}/{uuid.uuid4().hex}"
        self._staged_here.add(attempt)
        write_fn(attempt)
        return attempt

    def complete(self, attempt: str) -> str:
        """Commit a staged directory and return its path."""
        Location(self.spark, f"{attempt}/{_COMPLETION_MARKER}").write_empty()
        return attempt

    def ensure(self, name: str, write_fn: Callable[[str], object]) -> str:
        """Return a partition's path, writing and committing it first if it is not yet committed."""
        return self.completed(name).get(name) or self.complete(
            self.stage(name, write_fn)
        )

    def read(self, schema: str | None = None) -> DataFrame:
        """Read all committed Parquet partitions. At least one must exist if no schema is given."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*self.completed().values())

    def destroy_own(self, but: Collection[str]) -> list[str]:
        """Empty the directories this instance staged, except those in ``but``. Return any others still non-empty.

        Commit markers are kept so that partition numbering has no gaps.
        """
        for attempt in self._staged_here.difference(but):
            for path in Location(self.spark, attempt).glob("*"):
                if not path.endswith(f"/{_COMPLETION_MARKER}"):
                    location = Location(self.spark, path)
                    location.file_system.delete(location.hadoop_path, True)
            self._staged_here.remove(attempt)
        listed_paths = Location(self.spark, self.folder).glob("*/*")
        attempts = [
            "/".join([self.folder, *path.split("/")[-2:]]) for path in listed_paths
        ]
        return [
            attempt
            for attempt in attempts
            if attempt not in but and Location(self.spark, attempt).size()
        ]


def format_partition_name(number: int, label: str) -> str:
    """Build a zero-padded partition name that sorts by number."""
    return f"{number:010d}-{label}"


def number_of(name: str) -> int:
    """Parse the number from a name built by ``format_partition_name``."""
    return int(name.partition("-")[0])


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one table version. ``parts`` lists its snapshot followed by its deltas, oldest first."""

    version: int
    schema: dict
    keys: list[str]
    order: str | None
    parts: list[str]
    last_batches: dict[str, int]

    def holds(self, batch: BatchToken | None) -> bool:
        return batch is not None and batch.number <= self.last_batches.get(
            batch.sender, -1
        )


class Table:
    """A versioned Parquet table that supports full overwrites and, if it has keys, upserts.

    A merge writes only the changed rows as a delta, which is applied to the latest snapshot on read. For each key,
    the row with the highest ``order`` value wins, or the last one merged if ``order`` is unset. Once ``max_pending``
    deltas accumulate, the next merge compacts them into one delta, or into a new snapshot if they are large enough.

    The first write sets the keys and ordering column and, for keyed tables, the schema. A table opened without keys
    uses the stored ones. A ``clustered`` writer range-partitions snapshots by the keys and sorts each file by the
    last key, so selective lookups on the first or last key avoid a full scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        keys: Sequence[str] = (),
        order: str | None = None,
        max_pending: int = 16,
        clustered: bool = False,
    ) -> None:
        self.spark = spark
        self._parts = PartitionStore(spark, base_dir)
        self.keys = list(keys)
        self._order = order
        self._max_pending = max_pending
        self._clustered = clustered
        self._newest_seen = -1

    def version(self) -> int:
        """Return the latest committed version, starting at 0, or -1 if there is none.

        Only the initial lookup lists all versions. Versions are consecutive, so later lookups probe by name.
        """
        if self._newest_seen < 0 or not self._folder_of(self._newest_seen):
            self._newest_seen = max(map(number_of, self._parts.completed()), default=-1)
        else:
            while self._folder_of(self._newest_seen + 1):
                self._newest_seen += 1
        return self._newest_seen

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version() >= 0

    def last_batch(self, sender: str) -> int:
        """Return the sender's last committed batch number, or -1 if there is none."""
        return self._base().last_batches.get(sender, -1)

    def holds(self, batch: BatchToken) -> bool:
        """Return whether the batch is already committed."""
        return self._base().holds(batch)

    def replace(self, df: DataFrame, batch: BatchToken | None = None) -> DataFrame:
        """Overwrite the table with ``df`` unless the batch is already committed, and return the stored rows."""
        base = self._base()
        return self._rows(
            base
            if base.holds(batch)
            else self._commit(base, self._conforming(df, base), [], batch)
        )

    def replace_by_latest(self, changelog: DataFrame) -> DataFrame:
        """Overwrite the table with the highest-``order`` row per key, using one shuffle even if clustered."""
        base = self._base()
        if not (base.keys and base.order):
            raise ValueError(
                "Only a table with keys and an order knows its latest rows."
            )
        return self._rows(
            self._commit(
                base, self._conforming(changelog, base), [], None, has_repeats=True
            )
        )

    def merge(self, changes: DataFrame, batch: BatchToken | None = None) -> None:
        """Upsert ``changes``, which must have one row per key, unless the batch is already committed."""
        if not self.keys:
            raise ValueError("Only a table with keys can be merged into.")
        base = self._base()
        if base.holds(batch):
            return
        df, base_parts = self._conforming(changes, base), base.parts
        if base_parts:
            df = df.withColumn(_VERSION_COLUMN, F.lit(base.version + 1).cast("long"))
        if len(base_parts) > self._max_pending:
            deltas = self._changes(base, base_parts[1:]).union(df)
            snapshot_size, *delta_sizes = (
                Location(self.spark, path).size() for path in self._paths(base_parts)
            )
            if sum(delta_sizes) >= _COMPACTION_THRESHOLD * snapshot_size:
                df, base_parts = _merge_on_read(self._snapshot(base), deltas, base), []
            else:
                df, base_parts = (
                    get_latest_records(
                        deltas, self.keys, self._order or _VERSION_COLUMN
                    ),
                    base_parts[:1],
                )
        self._commit(base, df, base_parts, batch)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table at ``version`` (default: latest). Later writes do not affect the result."""
        return self._rows(self._manifest(version))

    def read_for(
        self, keys_df: DataFrame, key: str, version: int | None = None
    ) -> DataFrame:
        """Read the rows that match ``keys_df`` on ``key``, one of the table's key columns, in a single scan."""
        manifest = self._manifest(version)
        matched_df = semi_join_with_pushdown(
            self._layers(manifest, manifest.parts), keys_df, key
        )
        return (
            get_latest_records(
                matched_df, manifest.keys, manifest.order or _VERSION_COLUMN
            )
            if manifest.parts[1:]
            else matched_df
        ).drop(_VERSION_COLUMN)

    def count_stored(self, version: int | None = None) -> int:
        """Count the rows in a version's files, including superseded rows. Reads only the Parquet footers."""
        manifest = self._manifest(version)
        return self._layers(manifest, manifest.parts).count()

    def differing(self, left_version: int, right_version: int) -> list[DataFrame]:
        """Return the rows of both versions, limited to keys upserted between them if they share a snapshot."""
        manifests = self._manifest(left_version), self._manifest(right_version)
        if (changes := self._merged_between(*manifests)) is None:
            return list(map(self._rows, manifests))
        return [
            semi_join(self._rows(manifest), changes, manifest.keys)
            for manifest in manifests
        ]

    def compared(self, old: int, new: int, key: str, column: str) -> DataFrame:
        """Return the keys with a column's value at versions ``old`` and ``new``, or null where the row is missing.

        If the versions share a snapshot, one scan reads only the rows whose ``key`` was upserted between them.
        """
        old_manifest = self._manifest(old)
        new_manifest = self._manifest(new)
        if (changes := self._merged_between(old_manifest, new_manifest)) is None:
            old_df, new_df = (
                self._rows(m).select(*m.keys, column)
                for m in (old_manifest, new_manifest)
            )
            comparison_df = old_df.join(new_df, old_manifest.keys, "full")
        else:
            matched_df = semi_join_with_pushdown(
                self._layers(
                    old_manifest, sorted({*old_manifest.parts, *new_manifest.parts})
                ),
                changes,
                key,
            )
            order_cols = [
                F.when(
                    F.col(_VERSION_COLUMN) <= version,
                    F.col(old_manifest.order or _VERSION_COLUMN),
                )
                for version in (old, new)
            ]
            comparison_df = matched_df.groupBy(old_manifest.keys).agg(
                *[F.max_by(column, col) for col in order_cols]
            )
        return comparison_df.toDF(*old_manifest.keys, "old", "new")

    def live_paths(self, version: int | None = None) -> list[str]:
        """Return the directories a version (default: latest) uses. Those no retained version uses can be deleted."""
        return self._paths(self._manifest(version).parts)

    def destroy_old_versions(self) -> list[str]:
        """Delete this instance's writes that the latest version doesn't use. Return other writers' unused paths."""
        return self._parts.destroy_own(but=self.live_paths())

    def _paths(self, parts: list[str]) -> list[str]:
        return [f"{self._parts.folder}/{part}" for part in parts]

    def _folder_of(self, version: int) -> str | None:
        name = format_partition_name(version, "version")
        return self._parts.completed(name).get(name)

    def _manifest(self, version: int | None = None) -> _Manifest:
        version_dir = self._folder_of(self.version() if version is None else version)
        if not version_dir:
            raise FileNotFoundError(
                f"No such table has been written to {self._parts.folder}."
            )
        manifest_file = Location(self.spark, f"{version_dir}/{_MANIFEST_FILE}")
        if not manifest_file.is_file():
            raise FileNotFoundError(f"The version in {version_dir} has been destroyed.")
        manifest = _Manifest(**json.loads(manifest_file.read_text()))
        if self.keys and (self.keys, self._order) != (manifest.keys, manifest.order):
            raise TableMismatchError(
                f"{self._parts.folder} has the keys {manifest.keys} and the order {manifest.order},"
                f" not {self.keys} and {self._order}."
            )
        return manifest

    def _base(self) -> _Manifest:
        """Return the base manifest for the next write: the latest one, or an empty one for a new table."""
        version = self.version()
        return (
            self._manifest(version)
            if version >= 0
            else _Manifest(version, {}, self.keys, self._order, [], {})
        )

    def _rows(self, manifest: _Manifest) -> DataFrame:
        snapshot = self._snapshot(manifest)
        delta_parts = manifest.parts[1:]
        return (
            _merge_on_read(snapshot, self._changes(manifest, delta_parts), manifest)
            if delta_parts
            else snapshot
        )

    def _merged_between(self, left: _Manifest, right: _Manifest) -> DataFrame | None:
        """Read the deltas present in only one of two versions, or return None if their snapshots differ."""
        if left.parts[0] != right.parts[0]:
            return None
        return self._changes(left, sorted(set(left.parts) ^ set(right.parts)))

    def _layers(self, manifest: _Manifest, parts: list[str]) -> DataFrame:
        """Read a snapshot and deltas in one scan, assigning snapshot rows version -1 so they rank as oldest."""
        return self._changes(manifest, parts).fillna({_VERSION_COLUMN: -1})

    def _snapshot(self, manifest: _Manifest) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(manifest.schema)).parquet(
            *self._paths(manifest.parts[:1])
        )

    def _changes(self, manifest: _Manifest, parts: list[str]) -> DataFrame:
        schema = StructType.fromJson(manifest.schema).add(_VERSION_COLUMN, "long")
        return self.spark.read.schema(schema).parquet(*self._paths(parts))

    def _conforming(self, df: DataFrame, base: _Manifest) -> DataFrame:
        if missing_cols := {*base.keys, base.order} - {*df.columns, None}:
            raise TableMismatchError(
                f"The rows for {self._parts.folder} lack {sorted(missing_cols)}."
            )
        if not (base.keys and base.parts):
            return df
        expected_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromJson(base.schema)
        }
        if dict(df.dtypes) != expected_types:
            raise TableMismatchError(
                f"{self._parts.folder} has the columns {expected_types}, not {dict(df.dtypes)}."
            )
        return df.select(*expected_types)

    def _commit(
        self,
        base: _Manifest,
        df: DataFrame,
        base_parts: list[str],
        batch: BatchToken | None,
        has_repeats: bool = False,
    ) -> _Manifest:
        """Commit ``df`` as the next version: a delta on top of ``base_parts``, or a snapshot if there are none."""
        is_clustered = self._clustered and not base_parts
        if is_clustered:
            df = df.repartitionByRange(*base.keys)
        if has_repeats:
            df = get_latest_records(df, base.keys, base.order)
        writer = (
            df.sortWithinPartitions(base.keys[-1]).write.options(**_SMALL_PAGE_OPTIONS)
            if is_clustered
            else df.write
        )
        version_dir = self._parts.stage(
            format_partition_name(base.version + 1, "version"), writer.parquet
        )
        schema = df.drop(_VERSION_COLUMN).schema
        parts = [*base_parts, version_dir.removeprefix(f"{self._parts.folder}/")]
        last_batches = base.last_batches | dict([batch] if batch else [])
        manifest = _Manifest(
            base.version + 1,
            schema.jsonValue(),
            base.keys,
            base.order,
            parts,
            last_batches,
        )
        Location(self.spark, f"{version_dir}/{_MANIFEST_FILE}").write_text(
            json.dumps(asdict(manifest))
        )
        self._parts.complete(version_dir)
        return manifest


def _merge_on_read(
    snapshot: DataFrame, changes: DataFrame, manifest: _Manifest
) -> DataFrame:
    changed_keys = changes.select(manifest.keys)
    if manifest.order:
        matched_df = snapshot.join(changed_keys, manifest.keys, "left_semi")
        changes = changes.drop(_VERSION_COLUMN).unionByName(matched_df)
    latest_df = get_latest_records(
        changes, manifest.keys, manifest.order or _VERSION_COLUMN
    ).select(snapshot.columns)
    return latest_df.unionByName(
        snapshot.join(changed_keys, manifest.keys, "left_anti")
    )
