"""Stored tables that are updated incrementally, a few partitions at a time.

A release contains only the partitions that it changed. Its metadata maps every partition of the
table to the release that holds its current files, so unchanged partitions are neither copied nor
rewritten and an interrupted update leaves the previous version readable.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from casewright.frames import create_empty_df
from casewright.operators.grouping import get_latest_records
from casewright.schema import to_ddl
from casewright.sources.folders import Folder, escape_glob
from casewright.sources.key_ranges import KeyLookup, KeyRange, compute_key_ranges
from casewright.sources.releases import Release, ReleaseManager, restore_columns

# Named like a partition directory so that one scan can span multiple releases.
_ROWS_DIR = "table=rows"
_KEY_RANGES_FILE = "key_ranges.json"

_ROWS_PER_FILE = 1_000_000
# Keep pages small, because a lookup decodes a whole Parquet page for each key.
_ROWS_PER_PAGE = 2_000
_MAX_LAYERS = 12
# Compaction stops at the first layer over this many times the size of all newer layers combined.
_LAYER_GROWTH_FACTOR = 2


class PartitionedStore:
    """A Parquet table partitioned by non-null columns, with support for per-partition overwrite."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        columns: Mapping[str, str],
        folders: Mapping[str, str],
    ):
        self._spark = spark
        self._columns = columns
        self._folders = folders
        self.releases = ReleaseManager(spark, root)

    def _holders(self) -> dict[str, int]:
        current = self.releases.current()
        return current.notes["folders"] if current else {}

    def _scan(
        self, release_by_path: Mapping[str, int], with_release: bool = False
    ) -> DataFrame:
        """Read the given partitions or individual files, each from the release that holds it."""
        columns = {**self._columns, "release": "int"} if with_release else self._columns
        if not release_by_path:
            return create_empty_df(self._spark, columns)
        paths = [
            escape_glob(f"{self.releases.path_of(number)}/{_ROWS_DIR}/{relative_path}")
            for relative_path, number in release_by_path.items()
        ]
        reader = self._spark.read.schema(to_ddl({**columns, **self._folders}))
        stored_df = reader.option("basePath", self.releases.root).parquet(*paths)
        return restore_columns(stored_df, columns, list(self._folders))

    def read(self, with_release: bool = False) -> DataFrame:
        """Read the current table, optionally with the ``release`` number that wrote each row."""
        return self._scan(self._holders(), with_release)

    def publish(self, **notes: Any) -> AbstractContextManager[Release]:
        """Open a release that inherits all partitions of the current table."""
        return self.releases.publish(folders=self._holders(), **notes)

    def replace(self, release: Release, df: DataFrame) -> None:
        """Overwrite only the partitions that are present in ``df``."""
        df.write.partitionBy(*self._folders).parquet(release.part(_ROWS_DIR))
        pattern = "/".join(f"{name}=*" for name in self._folders)
        written_partitions = Folder(self._spark, release.part(_ROWS_DIR)).glob(pattern)
        release.notes["folders"].update(
            dict.fromkeys(written_partitions, release.number)
        )


class KeyedStore(PartitionedStore):
    """A log-structured store with one row per key, where upserts avoid full scans and rewrites.

    Each upsert adds a layer, and reads take each key from the newest layer that contains it. Once
    there are many layers, the small recent ones are compacted, so a row is rewritten only a
    logarithmic number of times and the large base layer only after a comparable volume of changes.

    If the first key column is a ``bigint``, layers are sorted by key and store that column's range
    for each file. A lookup then opens only the files that may contain its keys, and a small lookup
    decodes only the pages near them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        columns: Mapping[str, str],
        key: Sequence[str],
    ):
        super().__init__(
            spark, root, {**columns, "deleted": "boolean"}, {"layer": "int"}
        )
        self._key, self._names = list(key), list(columns)
        self._is_sorted = columns[key[0]] == "bigint"

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        return get_latest_records(versions_df, self._key, ["release"])

    def read(self) -> DataFrame:
        """Read the current table. The base layer is only filtered, never aggregated."""
        layers = list(self._holders().items())
        df = self._scan(dict(layers[:1]), with_release=True)
        if layers[1:]:
            updates_df = self._scan(dict(layers[1:]), with_release=True)
            df = df.join(updates_df, self._key, "anti").unionByName(
                self._newest(updates_df)
            )
        return df.filter("NOT deleted").select(*self._names)

    def _key_ranges(self) -> dict[KeyRange, int]:
        """Map each file's key range to its release. A layer without saved ranges is one entry."""
        ranges = {}
        for layer, number in self._holders().items():
            release_dir = Folder(self._spark, self.releases.path_of(number))
            entries = (
                json.loads(release_dir.read_text(_KEY_RANGES_FILE))
                if release_dir.exists(_KEY_RANGES_FILE)
                else [[layer]]
            )
            ranges |= {KeyRange(*entry): number for entry in entries}
        return ranges

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Read a superset of the current rows that match ``keys_df`` on the first key column."""
        ranges = self._key_ranges()
        lookup = KeyLookup(keys_df, self._key[0], list(ranges))
        versions_df = self._scan(
            {hit.path: ranges[hit] for hit in lookup.hits}, with_release=True
        )
        return (
            self._newest(lookup.narrow(versions_df))
            .filter("NOT deleted")
            .select(*self._names)
        )

    def _add_layer(self, release: Release, df: DataFrame) -> None:
        layer = f"layer={release.number}"
        layer_dir = Folder(self._spark, release.part(f"{_ROWS_DIR}/{layer}"))
        df = df.orderBy(*self._key) if self._is_sorted else df
        writer = df.write.option("maxRecordsPerFile", _ROWS_PER_FILE)
        writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE).parquet(
            layer_dir.path
        )
        if self._is_sorted and len(layer_dir.glob("part-*")) > 1:
            stored_df = self._spark.read.schema(df.schema).parquet(
                escape_glob(layer_dir.path)
            )
            ranges = compute_key_ranges(stored_df, self._key[0], layer)
            Folder(self._spark, release.path).create_text(
                _KEY_RANGES_FILE, json.dumps(ranges)
            )
        release.notes["folders"][layer] = release.number

    def _layers_to_merge(self, layers: Mapping[str, int]) -> dict[str, int]:
        selected, selected_size = {}, 0
        for name, number in (
            reversed(layers.items()) if len(layers) >= _MAX_LAYERS else ()
        ):
            size = Folder(self._spark, self.releases.path_of(number)).size(
                f"{_ROWS_DIR}/{name}"
            )
            if selected and size > _LAYER_GROWTH_FACTOR * selected_size:
                break
            selected[name], selected_size = number, selected_size + size
        return selected

    def upsert(
        self,
        release: Release,
        df: DataFrame,
        resolve: Callable[[DataFrame], DataFrame] | None = None,
        deleted: str = "false",
        stored: DataFrame | None = None,
    ) -> None:
        """Insert the rows of ``df``, replacing any stored rows with the same key.

        Args:
            resolve: Optional conflict resolver. It receives both stored and new rows and returns
                one row per key. Only the results that are not already stored are written.
            deleted: A SQL predicate for the rows of ``df`` that are tombstones for their key.
            stored: A precomputed :meth:`read_near` result for ``df`` or a superset of it.
        """
        layers = release.notes["folders"]
        if resolve and layers:
            stored = self.read_near(df) if stored is None else stored
            df = resolve(stored.union(df.select(*self._names))).subtract(stored)
        elif resolve:
            df = resolve(df.select(*self._names))
        df = df.selectExpr(*self._names, f"{deleted} AS deleted")
        df = df.withColumn("release", lit(release.number))
        if layers_to_compact := self._layers_to_merge(layers):
            df = self._newest(
                df.unionByName(self._scan(layers_to_compact, with_release=True))
            )
            for name in layers_to_compact:
                del layers[name]
        # A tombstone is needed only while an older layer may still contain its key.
        df = df if layers else df.filter("NOT deleted")
        self._add_layer(release, df.drop("release"))
