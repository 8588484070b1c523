"""Versioned copy-on-write Parquet table that rewrites only the partitions that change.

``data/N/key_range=K`` holds partition K as written by version N, and ``manifests/N`` maps each partition to the version
that holds its data as of N. The manifest is written last, so an interrupted update is never visible to readers.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from spindlewatch.operators.reshape import create_small_df
from spindlewatch.sources.storage import ManagedFolders, list_child_names, is_committed

RETAINED_VERSIONS = 3
MAX_PARTITIONS = 65_536

_PARTITION = "key_range"
_MANIFEST_SCHEMA = f"{_PARTITION} bigint, version bigint"


def key_ranges(key: str, width: int) -> Column:
    """Build a range partition expression for an integer key. Partition IDs wrap around to bound the manifest size."""
    return expr(f"pmod(coalesce({key}, 0) DIV {width}, {MAX_PARTITIONS})")


class SnapshotTable:
    """A table whose readers see the latest committed version. Without ``partitioning``, it has a single partition.

    A writer deletes its own files once none of the last three versions references them. Files from earlier
    runs are left in place; ``superseded`` lists those that are safe to delete.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partitioning: Column | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._partition = (lit(0) if partitioning is None else partitioning).alias(
            _PARTITION
        )
        self._written = ManagedFolders(spark)
        self._manifests: dict[int | None, dict[int, int]] = {None: {}}

    def latest_version(self, before: int | None = None) -> int | None:
        """Return the latest committed version (earlier than ``before``, if given), or None if there is none."""
        for version in sorted(self._numbers("manifests"), reverse=True):
            if (before is None or version < before) and is_committed(
                self._spark, self._manifest_folder(version)
            ):
                return version
        return None

    def read(
        self, before: int | None = None, partitions: Iterable[int] | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one preceding version ``before``, optionally limited to ``partitions``."""
        manifest = self._manifest(self.latest_version(before))
        selected = (
            manifest.keys() if partitions is None else manifest.keys() & partitions
        )
        return self._spark.read.schema(self._schema).parquet(
            *(self._folder(manifest[key], key) for key in selected)
        )

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition IDs of the rows in ``df``."""
        return [row[0] for row in df.select(self._partition).distinct().collect()]

    def commit(
        self, version: int, df: DataFrame, partitions: Iterable[int] | None = None
    ) -> None:
        """Replace the given partitions, or the whole table, with ``df``. No-op if the version is already committed."""
        if is_committed(self._spark, self._manifest_folder(version)):
            return
        path = f"{self._path}/data/{version}"
        previous = self._manifest(self.latest_version(before=version))
        self._written.write(
            df.select("*", self._partition).hint("rebalance", _PARTITION),
            path,
            _PARTITION,
        )
        written = (
            name.partition("=")[2]
            for name in list_child_names(self._spark, path)
            if name.startswith(_PARTITION)
        )
        unchanged = (
            {}
            if partitions is None
            else {key: previous[key] for key in previous.keys() - partitions}
        )
        manifest = unchanged | dict.fromkeys(map(int, written), version)
        manifest_df = create_small_df(
            self._spark, manifest.items(), _MANIFEST_SCHEMA
        ).coalesce(1)
        self._written.write(manifest_df, self._manifest_folder(version))
        self._manifests[version] = manifest
        self._retire()

    def merge(
        self,
        version: int,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions affected by ``changes`` by applying ``merge_fn`` to their existing rows.

        Existing rows are read from the snapshot preceding this version, so replaying a version is idempotent.
        """
        affected_partitions = (
            None
            if self.latest_version(before=version) is None
            else self.partitions_of(changes)
        )
        self.commit(
            version,
            merge_fn(self.read(version, affected_partitions)),
            affected_partitions,
        )

    def upsert(self, version: int, changes: DataFrame, key: str) -> None:
        """Replace or insert one row per key."""
        self.merge(
            version,
            changes,
            lambda target: changes.unionByName(target.join(changes, key, "left_anti")),
        )

    def superseded(self) -> list[str]:
        """List data directories from any run that no retained version references, for a retention job to delete."""
        return self._unused(self._numbers("data"), self._kept_versions())

    def _kept_versions(self) -> list[int]:
        retained = []
        while (
            len(retained) < RETAINED_VERSIONS
            and (v := self.latest_version(min(retained, default=None))) is not None
        ):
            retained.append(v)
        return retained

    def _unused(self, versions: Iterable[int], retained: list[int]) -> list[str]:
        in_use = {
            self._folder(data_ver, key)
            for v in retained
            for key, data_ver in self._manifest(v).items()
        }
        unused = []
        for path in (
            f"{self._path}/data/{version}"
            for version in versions
            if version < min(retained, default=0)
        ):
            subdirs = {
                f"{path}/{name}"
                for name in list_child_names(self._spark, path)
                if name.startswith(_PARTITION)
            }
            unused += sorted(subdirs - in_use) if subdirs & in_use else [path]
        return unused

    def _retire(self) -> None:
        """Delete this writer's expired manifests and unreferenced data.

        Only partitions listed in an expired manifest but not in the oldest retained one can have become unreferenced.
        """
        retained = self._kept_versions()
        for expired in [
            version
            for version in self._manifests
            if version is not None and version < min(retained)
        ]:
            replaced = (
                self._manifests.pop(expired).items()
                - self._manifest(min(retained)).items()
            )
            for path in (
                self._manifest_folder(expired),
                *self._unused({version for _, version in replaced}, retained),
            ):
                self._written.discard(path)

    def _manifest(self, version: int | None) -> dict[int, int]:
        if version not in self._manifests:
            manifest_df = self._spark.read.schema(_MANIFEST_SCHEMA).parquet(
                self._manifest_folder(version)
            )
            self._manifests[version] = dict(manifest_df.collect())
        return self._manifests[version]

    def _numbers(self, subdir: str) -> list[int]:
        return [
            int(name)
            for name in list_child_names(self._spark, f"{self._path}/{subdir}")
            if name.isdecimal()
        ]

    def _manifest_folder(self, version: int) -> str:
        return f"{self._path}/manifests/{version}"

    def _folder(self, version: int, partition: int) -> str:
        return f"{self._path}/data/{version}/{_PARTITION}={partition}"
