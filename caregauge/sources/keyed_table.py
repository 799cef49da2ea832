"""Merge-on-read upserts over plain Parquet, whose cost scales with the changed rows rather than the table size.

A table is an LSM-style stack of *layers*, in which newer rows supersede older ones with the same key. An upsert
appends a layer containing only its own rows. Small layers are compacted as they accumulate, as are large layers of
similar size, so write amplification is logarithmic. A large layer is sorted into files of bounded size, whose Parquet
row groups are numbered *blocks*, and the min/max key of each file and block is stored alongside them. A key lookup
reads only the blocks whose range contains a requested key, however widely those keys are scattered.

Each write creates a new version directory with a manifest of the table's layers, and is committed only once that
directory has a completion marker. An interrupted write therefore leaves the table unchanged. Concurrent writers
are not supported.
"""

import json
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import reduce
from itertools import takewhile
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caregauge.operators.joins import hint_shuffle_hash_if_large, join_null_safe
from caregauge.operators.key_ranges import key_ranges, find_matching_ranges
from caregauge.operators.picks import last_per_key
from caregauge.sources.folders import (
    child_names,
    is_finished,
    mark_finished,
    materialize,
    read_text_file,
    write_text_file,
)
from caregauge.sources.tables import create_inline_table

_LAYERS, _LAST_BEGUN = "_LAYERS", "_LAST_BEGUN"
_VERSION_DIGITS = 9
_ROW_GROUP_LIMIT_OPTION = "parquet.block.row.count.limit"
# A scan that needs more blocks than this reads their files in full, to keep the IN predicate small.
_MAX_NAMED_BLOCKS = 1 << 15

# Layer version -> file path -> block IDs.
BlockIndex = dict[int, dict[str, list[int]]]


class Layer(NamedTuple):
    """Metadata for one write: its version, row count, and whether file and block key ranges are stored."""

    version: int
    n_rows: int
    has_ranges: bool


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table with one row per distinct value of ``keys``. Key comparisons are null-safe.

    Attributes:
        schema: The table schema as a DDL string.
        keys: The key columns in sort order. List the columns used for lookups first.
        compact_after: Maximum number of small layers left uncompacted.
        file_rows: Maximum number of rows per sorted file, and across all small layers combined.
        block_rows: Maximum number of rows that a single-key lookup reads from a large layer.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    compact_after: int = 16
    file_rows: int = 1 << 18
    block_rows: int = 1 << 12

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.layers())

    def layers(self) -> list[Layer]:
        """Return the current layers, oldest first. Avoids a directory listing, regardless of the number of writes."""
        version_dirs = map(self._path, range(self._last_begun(), -1, -1))
        if (
            latest_dir := next(
                (path for path in version_dirs if is_finished(self.spark, path)), None
            )
        ) is None:
            return []
        manifest = json.loads(read_text_file(self.spark, f"{latest_dir}/{_LAYERS}"))
        if manifest["keys"] != list(self.keys):
            raise ValueError(
                f"{self.folder} is keyed by {manifest['keys']}, not by {list(self.keys)}"
            )
        return [Layer(*layer) for layer in manifest["layers"]]

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``matching``, whose rows must be distinct.

        ``matching`` may contain any columns that upserts never change, and the leading key columns among them are used
        for block pruning. It is evaluated more than once. The result is a snapshot, unaffected by later writes.
        """
        layers = self.layers()
        block_index = self._blocks_to_read(layers, matching)
        if layers and matching is not None:
            matching = hint_shuffle_hash_if_large(matching, matching.count())
        base_df = _drop_tombstones(self._newest(layers[:1], block_index, matching))
        if len(layers) <= 1:
            return base_df
        changes_df = self._newest(layers[1:], block_index, matching)
        keys_df = hint_shuffle_hash_if_large(
            changes_df.select(*self.keys), sum(layer.n_rows for layer in layers[1:])
        )
        return join_null_safe(base_df, keys_df, self.keys, "anti").unionByName(
            _drop_tombstones(changes_df)
        )

    def overwrite(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self._commit(
            df.select(*self._columns(), F.lit(False).alias("_deleted")), [], sort=True
        )

    def upsert(
        self,
        df: DataFrame,
        delete_where: Column | None = None,
        notes: Sequence[str] = (),
    ) -> DataFrame:
        """Insert or replace one row per key, and return the written rows with the extra columns named in ``notes``.

        Rows that match ``delete_where`` delete their key instead.
        """
        is_deleted = (
            F.lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        changes_df = df.select(*self._columns(), *notes, is_deleted.alias("_deleted"))
        layers = self._commit(changes_df, self.layers(), sort=False)
        self._compact(layers)
        return _drop_tombstones(
            self.spark.read.schema(changes_df.schema).parquet(
                self._path(layers[-1].version, "rows")
            )
        )

    def unused_folders(self) -> list[str]:
        """Return the version directories that new readers no longer use. Cleanup is left to a retention policy."""
        live_versions = {layer.version for layer in self.layers()}
        return [
            self._path(version)
            for version in self._listed_versions()
            if version not in live_versions
        ]

    def _columns(self) -> list[Column]:
        return [
            F.col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(self.schema)
        ]

    def _path(self, version: int, *parts: str) -> str:
        return "/".join([self.folder, f"{version:0{_VERSION_DIGITS}d}", *parts])

    def _blocks_to_read(
        self, layers: list[Layer], matching: DataFrame | None
    ) -> BlockIndex:
        """Return the blocks that may contain a matching row. Layers absent from the result need a full scan."""
        indexed_layers = [layer for layer in layers if layer.has_ranges]
        key_prefix = (
            []
            if matching is None
            else list(takewhile(matching.columns.__contains__, self.keys))
        )
        if not (indexed_layers and key_prefix):
            return {}

        def read_ranges(name: str) -> DataFrame:
            return self.spark.read.parquet(
                *(self._path(layer.version, name) for layer in indexed_layers)
            )

        keys_df = matching.select(key_prefix)
        blocks_df = read_ranges("blocks")
        if (
            sum(layer.n_rows for layer in indexed_layers)
            > self.file_rows * self.block_rows
        ):
            # The block index itself no longer fits in one file, so prune it by file-level key ranges first.
            file_names = [
                row.file_name
                for row in find_matching_ranges(read_ranges("files"), keys_df).collect()
            ]
            blocks_df = blocks_df.filter(F.col("file_name").isin(file_names))
        files_df = (
            find_matching_ranges(blocks_df, keys_df)
            .groupBy("_version", "file_name")
            .agg(F.collect_list("_block"))
        )
        block_index: BlockIndex = {layer.version: {} for layer in indexed_layers}
        for version, file_name, block_ids in files_df.collect():
            block_index[version][self._path(version, "rows", file_name)] = block_ids
        return block_index

    def _newest(
        self, layers: list[Layer], block_index: BlockIndex, matching: DataFrame | None
    ) -> DataFrame:
        """Return the latest row per key across ``layers``, including ``_deleted`` tombstones."""
        full_scan = self._scan(
            [
                self._path(layer.version, "rows")
                for layer in layers
                if layer.version not in block_index
            ]
        )
        pruned_scans = (
            self._scan_blocks(block_index[layer.version])
            for layer in layers
            if block_index.get(layer.version)
        )
        df = reduce(DataFrame.union, pruned_scans, full_scan).drop("_block")
        df = (
            df
            if matching is None
            else join_null_safe(df, matching, matching.columns, "semi")
        )
        return last_per_key(df, self.keys, ["_version"]) if len(layers) > 1 else df

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = f"{self.schema}, _deleted boolean, _version int, _block bigint"
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_inline_table(self.spark, [], schema)
        )

    def _scan_blocks(self, file_blocks: dict[str, list[int]]) -> DataFrame:
        df = self._scan(list(file_blocks))
        block_ids = [str(block_id) for ids in file_blocks.values() for block_id in ids]
        return (
            df.filter(f"_block IN ({', '.join(block_ids)})")
            if len(block_ids) <= _MAX_NAMED_BLOCKS
            else df
        )

    def _compact(self, layers: list[Layer]) -> None:
        """Compact the small layers once they exceed the count or row limit, along with older layers of similar size."""
        small_layers = list(
            takewhile(lambda layer: not layer.has_ranges, reversed(layers))
        )
        n_retained = len(layers) - len(small_layers)
        n_rows = sum(layer.n_rows for layer in small_layers)
        if len(small_layers) > self.compact_after or n_rows > self.file_rows:
            while n_retained and layers[n_retained - 1].n_rows <= 2 * n_rows:
                n_retained -= 1
                n_rows += layers[n_retained].n_rows
            merged_df = self._newest(layers[n_retained:], {}, None)
            self._commit(
                merged_df if n_retained else merged_df.filter(~F.col("_deleted")),
                layers[:n_retained],
                sort=True,
            )

    def _commit(
        self, df: DataFrame, base_layers: list[Layer], sort: bool
    ) -> list[Layer]:
        version = self._last_begun() + 1
        write_text_file(
            self.spark, f"{self.folder}/{_LAST_BEGUN}", f"{version:0{_VERSION_DIGITS}d}"
        )
        df = df.withColumn("_version", F.lit(version))
        data_path = self._path(version, "rows")
        df = self._in_blocks(df) if sort else df
        write_options = {
            "maxRecordsPerFile": self.file_rows,
            _ROW_GROUP_LIMIT_OPTION: self.block_rows,
        }
        df.write.options(**write_options).parquet(data_path)
        written_df = self.spark.read.schema(df.schema).parquet(data_path)
        n_rows = written_df.count()
        layers = [
            *base_layers,
            Layer(version, n_rows, has_ranges=sort and 2 * n_rows > self.file_rows),
        ]
        if layers[-1].has_ranges:
            self._write_ranges(written_df, version)
        write_text_file(
            self.spark,
            self._path(version, _LAYERS),
            json.dumps({"keys": list(self.keys), "layers": layers}),
        )
        mark_finished(self.spark, self._path(version))
        return layers

    def _in_blocks(self, df: DataFrame) -> DataFrame:
        """Sort by key and tag each row with its block's first row ID. An ID's low 33 bits are its partition offset."""
        sorted_df = df.orderBy(*self.keys).withColumn(
            "_block", F.monotonically_increasing_id()
        )
        offset_in_block = F.col("_block") % 2**33 % self.file_rows % self.block_rows
        return sorted_df.withColumn("_block", F.col("_block") - offset_in_block)

    def _block_ends(self, written_df: DataFrame) -> DataFrame:
        """Return each block's first and last row, with ``file_name``. Blocks are sorted, so these bound its keys."""
        df = written_df.withColumns(
            {
                "file_name": F.col("_metadata.file_name"),
                "_row": F.col("_metadata.row_index"),
            }
        )
        last_rows_df = materialize(
            df.groupBy("file_name").agg(F.max("_row").alias("_last_row"))
        )
        is_boundary = (F.col("_row") % self.block_rows).isin(0, self.block_rows - 1) | (
            F.col("_row") == F.col("_last_row")
        )
        return df.join(last_rows_df, "file_name").filter(is_boundary)

    def _write_ranges(self, written_df: DataFrame, version: int) -> None:
        file_key = ["_version", "file_name"]
        blocks_df = key_ranges(
            self._block_ends(written_df), [*file_key, "_block"], self.keys
        )
        writer = (
            blocks_df.repartition("file_name").sortWithinPartitions("file_name").write
        )
        writer.option(_ROW_GROUP_LIMIT_OPTION, self.block_rows).parquet(
            self._path(version, "blocks")
        )
        by_file = (
            self.spark.read.schema(blocks_df.schema)
            .parquet(self._path(version, "blocks"))
            .groupBy(file_key)
        )
        by_file.agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        ).write.parquet(self._path(version, "files"))

    def _last_begun(self) -> int:
        """Return the last version started. Lists the directory only if the pointer file is missing or incomplete."""
        # The read can fail while the writer is overwriting the pointer file.
        with suppress(Py4JJavaError):
            if (
                len(
                    version_text := read_text_file(
                        self.spark, f"{self.folder}/{_LAST_BEGUN}"
                    )
                )
                == _VERSION_DIGITS
            ):
                return int(version_text)
        return max(self._listed_versions(), default=-1)

    def _listed_versions(self) -> list[int]:
        names = [
            name for name in child_names(self.spark, self.folder) if name[0].isdigit()
        ]
        if not all(map(str.isdigit, names)):
            raise ValueError(
                f"{self.folder} holds a table in another layout; rebuild it in a new folder"
            )
        return list(map(int, names))


def _drop_tombstones(changes_df: DataFrame) -> DataFrame:
    return changes_df.filter(~F.col("_deleted")).drop("_deleted", "_version")
