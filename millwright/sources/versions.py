"""Versioned output storage with atomic commits.

Spark's overwrite mode deletes the old output before the new one exists. Here a job writes to a new
subfolder and then creates an empty commit marker beside it. Readers only see committed versions,
so a job that fails midway has no visible effect. Each location supports one writer at a time.

A version is either a full snapshot or a delta *layer* on a base version, encoded in its name.
"""

import re
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.sources.folders import Folder, StrPath, ManagedFolder, literal_path
from millwright.sources.scratch import freeing_shuffles

_COMMIT_MARKER = ".done"
_VERSION_PATTERN = re.compile(r"v(?P<number>\d{8,})-[0-9a-f]{8}(?:-on(?P<base>\d+))?")

# Text file at a fixed location that gives external tools the path of the current table or model.
LATEST_POINTER_FILE = "_LATEST"
# Number of recent versions that a long-running job retains for in-flight readers.
RETAINED_VERSIONS = 3
# Every 8th layer compacts the previous 7, every 64th the previous 63, and so on. This keeps both
# read and write amplification logarithmic in the number of layers.
COMPACTION_FACTOR = 8


class VersionNotFoundError(FileNotFoundError):
    """Raised when a required table or model has not been written yet."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another job publishes a version while this one is writing."""


class VersionStore:
    """Manages the numbered version folders of one output location."""

    def __init__(self, spark: SparkSession, path: StrPath):
        self.spark = spark
        self.root = Folder(spark, path)
        self._own: list[ManagedFolder] = []

    def published(self) -> dict[int, str]:
        """Return the path of each committed version, keyed by version number in ascending order."""
        committed = (
            name.removesuffix(_COMMIT_MARKER)
            for name in self.root.names()
            if name.endswith(_COMMIT_MARKER)
        )
        matches = filter(None, map(_VERSION_PATTERN.fullmatch, committed))
        return dict(
            sorted((int(match["number"]), self.root / match[0]) for match in matches)
        )

    def in_use(self) -> bool:
        """Return whether any version folder exists, committed or not."""
        return any(map(_VERSION_PATTERN.fullmatch, self.root.names()))

    def latest_number(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return max(self.published(), default=0)

    def layers(self, num_versions: int = 1) -> dict[int, str]:
        """Return the latest ``num_versions`` versions and all their bases, in ascending order."""
        published, required = self.published(), {}
        for version in list(published)[-num_versions:]:
            while version in published:
                required[version] = published[version]
                version = int(
                    _VERSION_PATTERN.fullmatch(required[version].rpartition("/")[2])[
                        "base"
                    ]
                    or 0
                )
        return dict(sorted(required.items()))

    @contextmanager
    def publish(self, base: int = 0) -> Iterator[Folder]:
        """Yield a staging folder for the next version and commit it if the block succeeds."""
        next_version = self.latest_number() + 1
        name = f"v{next_version:08d}-{uuid.uuid4().hex[:8]}" + (
            f"-on{base}" if base else ""
        )
        staging_dir = ManagedFolder(self.spark, self.root / name)
        yield staging_dir
        if self.latest_number() >= next_version:
            raise ConcurrentWriteError(
                f"Another job wrote to {self.root.path} in the meantime."
            )
        staging_dir.mark(_COMMIT_MARKER)
        self._own.append(staging_dir)

    @contextmanager
    def publish_layer(self) -> Iterator[tuple[Folder, list[str]]]:
        """Yield a staging folder for the next layer and the layer paths to compact into it."""
        layers, span = self.layers(), 1
        next_version = max(layers, default=0) + 1
        while next_version % (span * COMPACTION_FACTOR) == 0:
            span *= COMPACTION_FACTOR
        base = max(
            (version for version in layers if version <= next_version - span), default=0
        )
        with self.publish(base) as staging_dir:
            yield staging_dir, [
                path for version, path in layers.items() if version > base
            ]
        self.discard_superseded()

    def point_to(self, path: str) -> None:
        """Write the path of a folder in a published version to ``LATEST_POINTER_FILE``."""
        self.root.write_file(LATEST_POINTER_FILE, f"{path}\n".encode(), replace=True)

    def discard_superseded(self, protected_paths: Collection[str] = ()) -> None:
        """Delete old versions published by this instance. Those of other runs are never deleted."""
        if len(self._own) > RETAINED_VERSIONS:
            retained_paths = {
                *self.layers(RETAINED_VERSIONS).values(),
                *protected_paths,
            }
            for version_dir in [
                folder for folder in self._own if folder.path not in retained_paths
            ]:
                version_dir.delete()
                self._own.remove(version_dir)


class VersionedTable:
    """A Parquet table supporting full overwrites, with optional side tables, and delta layers."""

    def __init__(self, spark: SparkSession, path: StrPath):
        self.spark = spark
        self.versions = VersionStore(spark, path)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.versions.latest_number() > 0

    def read(self, name: str = "rows") -> DataFrame:
        """Read the current rows, or the side table with the given name."""
        layers = list(self.versions.layers().values())
        if not layers:
            raise VersionNotFoundError(
                f"No table has been stored at {self.versions.root.path} yet."
            )
        if len(layers) == 1 or name != "rows":
            return self._read_layer(layers[0], name)
        keys = Folder(self.spark, layers[-1]).read_file("keys").decode().splitlines()
        return _merge_layers([self._read_layer(layer) for layer in layers], keys)

    def replace(self, df: DataFrame, **side_tables: DataFrame) -> None:
        """Atomically overwrite the table with ``df``, which may be derived from the table."""
        with self.versions.publish() as version_dir, freeing_shuffles(self.spark):
            for name, table_df in {"rows": df, **side_tables}.items():
                table_df.write.parquet(version_dir / name)
        self.versions.point_to(version_dir / "rows")
        self.versions.discard_superseded()

    def append(self, df: DataFrame) -> None:
        """Append rows to a table without keys."""
        self.upsert(df, keys=())

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Idempotently insert or replace one row per key, writing the changes as a delta layer."""
        with self.versions.publish_layer() as (version_dir, layers_to_compact):
            merged_df = _merge_layers(
                [*map(self._read_layer, layers_to_compact), updates_df], keys
            )
            (
                merged_df.hint("rebalance") if layers_to_compact else merged_df
            ).write.parquet(version_dir / "rows")
            version_dir.write_file("keys", "\n".join(keys).encode())

    def _read_layer(self, layer_path: str, name: str = "rows") -> DataFrame:
        return self.spark.read.parquet(literal_path(f"{layer_path}/{name}"))


def _merge_layers(layers: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union the layers. If ``keys`` are given, keep only the latest layer's row for each key."""
    if not keys or len(layers) == 1:
        return reduce(DataFrame.unionByName, layers)
    row_struct = F.struct(*layers[-1].columns).alias("_row")
    indexed_dfs = (
        df.select(*keys, row_struct, F.lit(i).alias("_layer"))
        for i, df in enumerate(layers)
    )
    latest_row = F.max_by("_row", "_layer").alias("_row")
    return (
        reduce(DataFrame.union, indexed_dfs)
        .groupBy(*keys)
        .agg(latest_row)
        .select("_row.*")
    )
