"""Crash-safe Parquet tables with atomic, manifest-based commits.

Data is always written to a new folder and becomes visible only once a small manifest points to it.
Partial writes are therefore never read, nothing is overwritten, and no atomic folder rename is
needed. Each table supports a single writer at a time.
"""

import json
import logging
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, expr, lit, row_number, struct
from pyspark.sql.types import StructType

from basketweave.grouping import repartition_and_aggregate
from basketweave.sources.filesystem import FileSystem
from basketweave.sources.partitioning import Partitioning, by_hash
from basketweave.sources.tables import create_literal_df
from basketweave.staging import StagedTable, join_staged_table, stage

logger = logging.getLogger(__name__)


class WriteOnceTableStore:
    """A folder of named, immutable tables, each committed atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._files = FileSystem(spark)
        self._manifests: dict[str, dict[str, Any]] = {}

    def __contains__(self, name: str) -> bool:
        return name in self._manifests or self._files.exists(self._manifest_path(name))

    def names(self) -> list[str]:
        return self._files.names(f"{self._folder}/manifests")

    def save(self, name: str, df: DataFrame, **notes: Any) -> None:
        """Save ``df`` with ``notes`` as JSON metadata, unless the table already exists."""
        if name in self:
            return
        data_path = f"data/{name}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self._folder}/{data_path}")
        self.publish(name, data=data_path, schema=df.schema.jsonValue(), notes=notes)

    def publish(self, name: str, **manifest: Any) -> None:
        """Commit written data by creating the manifest that points to it."""
        self._files.publish_text(self._manifest_path(name), json.dumps(manifest))
        self._manifests[name] = manifest
        logger.info("saved %s in %s", name, self._folder)

    def load(self, *names: str) -> DataFrame:
        """Read one table, or the union of several tables with the same schema."""
        schema = StructType.fromJson(self._manifest(names[0])["schema"])
        return self._spark.read.schema(schema).parquet(
            *(self.path(name) for name in names)
        )

    def path(self, name: str) -> str:
        """Return the path of the folder that holds a table's Parquet files."""
        return f"{self._folder}/{self._manifest(name)['data']}"

    def notes(self, name: str) -> dict[str, Any]:
        return self._manifest(name)["notes"]

    def _manifest(self, name: str) -> dict[str, Any]:
        if name not in self._manifests:
            self._manifests[name] = json.loads(
                self._files.read_text(self._manifest_path(name))
            )
        return self._manifests[name]

    def _manifest_path(self, name: str) -> str:
        return f"{self._folder}/manifests/{name}"


class _VersionedTable:
    """A table written in numbered versions. Rewriting an existing version is a no-op.

    A version adds one Parquet folder, called a *segment* or *piece*, to each partition it modifies.
    The partitioning is fixed when the table is created.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, partitioning: Partitioning
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._files = FileSystem(spark)
        self._saved = WriteOnceTableStore(spark, folder)
        self.columns = StructType.fromDDL(schema).names
        self._partitioning = Partitioning(
            **self.notes().get("partitioning", asdict(partitioning))
        )

    def __contains__(self, version: int) -> bool:
        return self._name(version) in self._saved

    def versions(self, up_to: int | None = None) -> list[int]:
        versions = map(int, self._saved.names())
        return [version for version in versions if up_to is None or version <= up_to]

    def notes(self, up_to: int | None = None) -> dict[str, Any]:
        """Return the metadata of the latest version at or before ``up_to``, or ``{}`` if none."""
        versions = self.versions(up_to)
        return self._saved.notes(self._name(versions[-1])) if versions else {}

    def _partition(self) -> Column:
        return expr(f"string({self._partitioning.expression})")

    def _touched(
        self, partitions: Iterable[str], among: StagedTable | None
    ) -> set[str]:
        """Prune ``partitions`` to those that may contain rows matching ``among``."""
        partitions = set(partitions)
        if (
            partitions
            and among is not None
            and self._partitioning.column in among.df.columns
        ):
            partitions &= set(among.df.agg(collect_set(self._partition())).first()[0])
        return partitions

    def _load(
        self, segments: Sequence[str], schema: str, among: StagedTable | None
    ) -> DataFrame:
        if not segments:
            return create_literal_df(self._spark, [], schema)
        df = self._spark.read.schema(schema).parquet(
            *(f"{self._folder}/{s}" for s in segments)
        )
        if among is None:
            return df.drop("partition")
        matched_df = join_staged_table(df, among, among.df.columns, "left_semi")
        return matched_df.select(*df.drop("partition").columns)

    def _write(
        self, version: int, df: DataFrame, rebalance: bool = True
    ) -> dict[str, str]:
        """Write ``df``, sorted to enable data skipping, and return each partition's segment path."""
        data_path = f"data/{self._name(version)}-{uuid.uuid4().hex}"
        fields = StructType.fromDDL(self._schema)
        cast_columns = {
            field.name: col(field.name).cast(field.dataType) for field in fields
        }
        df = df.withColumns(cast_columns).withColumn("partition", self._partition())
        (
            (df.hint("rebalance", "partition") if rebalance else df)
            .sortWithinPartitions("partition", self._partitioning.column)
            .write.partitionBy("partition")
            .parquet(f"{self._folder}/{data_path}")
        )
        partition_dirs = self._files.names(f"{self._folder}/{data_path}")
        return {
            name.removeprefix("partition="): f"{data_path}/{name}"
            for name in partition_dirs
        }

    def _publish(self, version: int, **notes: Any) -> None:
        notes["partitioning"] = asdict(self._partitioning)
        self._saved.publish(self._name(version), notes=notes)

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:012d}"


class AppendOnlyTable(_VersionedTable):
    """A versioned, append-only table with a single partition by default."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partitioning: Partitioning | None = None,
    ):
        first_col = StructType.fromDDL(schema).names[0]
        super().__init__(
            spark, folder, schema, partitioning or Partitioning(first_col, "0")
        )

    def append(self, version: int, df: DataFrame) -> None:
        if version not in self:
            self._publish(version, added=self._write(version, df.select(*self.columns)))

    def read(
        self, version: int | None = None, among: StagedTable | None = None
    ) -> DataFrame:
        """Read the table as of ``version``; see :meth:`KeyedTable.read`."""
        appends = [
            self._saved.notes(self._name(v))["added"] for v in self.versions(version)
        ]
        partitions = self._touched(
            (partition for added in appends for partition in added), among
        )
        segments = [
            added[partition]
            for added in appends
            for partition in partitions & added.keys()
        ]
        return self._load(segments, self._schema, among)


class KeyedTable(_VersionedTable):
    """A merge-on-read table with one row per non-null key, supporting upserts and deletes.

    A version stores only its changes, so write cost scales with the batch rather than the table. By
    default the table is hash-partitioned on the first key column. A partition with ``compact_after``
    segments is compacted into one by the next version that modifies it, which bounds read
    amplification and purges deleted rows. The last ``keep_versions`` versions stay readable.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        partitioning: Partitioning | None = None,
        compact_after: int = 16,
        keep_versions: int = 16,
    ):
        if keep_versions < 2:
            raise ValueError(
                "repeating a batch needs the version before it, so keep at least two"
            )
        super().__init__(spark, folder, schema, partitioning or by_hash(key[0]))
        self.key = list(key)
        self._piece_schema = f"{schema}, _deleted BOOLEAN, _version BIGINT"
        self._compact_after = compact_after
        self._keep_versions = keep_versions
        self._own_pieces: set[str] = set()

    def read(
        self, version: int | None = None, among: StagedTable | None = None
    ) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest.

        ``among`` filters the result to the given values of some key columns. If these include the
        partitioning column, only the matching partitions are scanned.
        """
        return self._merged(self._partitions(version, among), among)

    def expired(self) -> list[str]:
        """List the folders written by earlier runs that no retained version references.

        An instance only deletes expired folders that it wrote itself; the caller may remove these.
        """
        versions = self.versions()
        unused = self._pieces(versions) - self._pieces(self._kept(versions))
        return sorted(
            filter(
                self._files.exists, (f"{self._folder}/{segment}" for segment in unused)
            )
        )

    def insert(
        self,
        version: int,
        df: DataFrame,
        first_partition: int | None = None,
        rebalance: bool = True,
    ) -> None:
        """Insert rows whose keys are known to be new. Reads are faster than after :meth:`merge`.

        If ``first_partition`` is set, it is recorded in the version metadata and all lower partitions
        are dropped. Disable ``rebalance`` to avoid a shuffle when tasks are already well sized.
        """
        df = df.select(*self.columns, expr("false AS _deleted"))
        self._commit(
            version,
            df,
            only_new=True,
            first_partition=first_partition,
            rebalance=rebalance,
        )

    def merge(
        self, version: int, upserts: DataFrame, deletions: DataFrame | None = None
    ) -> None:
        """Commit a version that applies ``upserts`` and ``deletions``, whose keys must not overlap."""
        changes = upserts.select(*self.columns, expr("false AS _deleted"))
        if deletions is not None:
            tombstones = deletions.select(*self.key, expr("true AS _deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._commit(version, changes)

    def add_counts(self, version: int, counts: StagedTable) -> None:
        """Add ``counts`` to the table's only non-key column, deleting rows whose count reaches 0."""
        (count_col,) = (column for column in self.columns if column not in self.key)
        keys = counts.select(*self.key)
        if counts.small:
            existing_df = self.read(version - 1, among=keys)
            totals = (
                existing_df.unionByName(counts.df)
                .groupBy(*self.key)
                .agg(F.sum(count_col).alias(count_col))
            )
        else:
            # A semi-join would shuffle all existing rows anyway, so use a single shuffle to both
            # find each key's latest row and add the new counts, whose _version is still null.
            partitions = self._partitions(version - 1, keys)
            segments = [
                segment
                for entry in partitions
                for segment in entry["base"] + entry["changes"]
            ]
            existing_df = self._load(segments, self._piece_schema, None)
            combined_df = existing_df.unionByName(counts.df, allowMissingColumns=True)
            is_active = "max(_version) = max(_version) FILTER (WHERE NOT _deleted)"
            totals = repartition_and_aggregate(
                combined_df,
                self.key,
                expr(f"if({is_active}, max_by(`{count_col}`, _version), 0) AS _stored"),
                expr(f"sum(`{count_col}`) FILTER (WHERE _version IS NULL) AS _added"),
            )
            totals = totals.where("_added IS NOT NULL")
            totals = totals.withColumn(count_col, expr("_stored + _added"))
        changes = totals.select(*self.columns, expr(f"`{count_col}` = 0 AS _deleted"))
        self._commit(version, changes, rebalance=counts.small)

    def restate(self, version: int, replacements: DataFrame, stale: DataFrame) -> None:
        """Replace the existing ``stale`` rows with ``replacements``, writing only the differences."""
        combined_df = replacements.select(
            *self.columns, expr("false AS _deleted")
        ).union(stale.select(*self.columns, expr("true AS _deleted")))
        changes = (
            combined_df.withColumn("_row", struct(*self.columns))
            .groupBy(*self.key)
            .agg(expr("sort_array(collect_list(struct(_deleted, _row))) AS _sides"))
            .where("NOT _sides[0]._row <=> get(_sides, 1)._row")
            .select(expr("_sides[0] AS _side"))
            .select("_side._row.*", "_side._deleted")
        )
        self._commit(version, changes)

    def _commit(
        self,
        version: int,
        changes: DataFrame,
        only_new: bool = False,
        first_partition: int | None = None,
        rebalance: bool = True,
    ) -> None:
        """Commit ``changes``, compacting partitions and deleting expired segments as needed.

        The layout lists each partition's ``base`` segments, whose keys are disjoint, and its
        ``changes`` segments.
        """
        if version in self:
            return
        if (latest_version := max(self.versions(), default=version)) > version:
            raise ValueError(
                f"version {version} is older than the stored version {latest_version}"
            )
        layout = dict(self.notes().get("layout", {}))
        df = changes.withColumn("_version", lit(version).cast("long"))

        segment_counts = {
            name: len(entry["base"] + entry["changes"])
            for name, entry in layout.items()
        }
        if compactable := [
            name
            for name, count in segment_counts.items()
            if count >= self._compact_after
        ]:
            staged = stage(df)
            to_compact = self._touched(compactable, staged)
            needs_compaction = self._partition().isin(*to_compact)
            compacted_df = self._merged(
                [layout.pop(p) for p in to_compact],
                None,
                staged.df.where(needs_compaction),
            )
            compacted_df = compacted_df.selectExpr(
                "*", "false AS _deleted", f"{version}L AS _version"
            )
            df = staged.df.where(~needs_compaction).unionByName(compacted_df)

        for partition, segment in self._write(version, df, rebalance).items():
            entry = layout.get(partition, {"base": [], "changes": []})
            kind = (
                "base"
                if not entry["changes"] and (only_new or not entry["base"])
                else "changes"
            )
            layout[partition] = entry | {kind: [*entry[kind], segment]}
            self._own_pieces.add(segment)
        if first_partition is not None:
            layout = {
                p: entry for p, entry in layout.items() if int(p) >= first_partition
            }
        self._publish(version, layout=layout, first_partition=first_partition)

        for segment in self._own_pieces - self._pieces(self._kept(self.versions())):
            self._files.delete(f"{self._folder}/{segment}")
            self._own_pieces.remove(segment)

    def _partitions(self, version: int | None, among: StagedTable | None) -> list[dict]:
        """Return the layout entry, as of ``version``, of each partition that may match ``among``."""
        versions = self.versions()
        if (
            version is not None
            and versions
            and versions[0] <= version < self._kept(versions)[0]
        ):
            raise ValueError(f"version {version} has expired")
        layout = self.notes(version).get("layout", {})
        return [layout[name] for name in self._touched(layout, among)]

    def _kept(self, versions: list[int]) -> list[int]:
        return versions[-self._keep_versions :]

    def _pieces(self, versions: Iterable[int]) -> set[str]:
        layouts = (
            self._saved.notes(self._name(version))["layout"] for version in versions
        )
        partitions = (entry for layout in layouts for entry in layout.values())
        return {
            segment
            for entry in partitions
            for segment in entry["base"] + entry["changes"]
        }

    def _merged(
        self,
        partitions: list[dict],
        among: StagedTable | None,
        pending_df: DataFrame | None = None,
    ) -> DataFrame:
        def load_segments(kind: str) -> DataFrame:
            segments = [segment for entry in partitions for segment in entry[kind]]
            return self._load(segments, self._piece_schema, among)

        df = load_segments("base")
        if pending_df is not None or any(entry["changes"] for entry in partitions):
            changes = (
                load_segments("changes")
                if pending_df is None
                else load_segments("changes").unionByName(pending_df)
            )
            version_rank = row_number().over(
                Window.partitionBy(*self.key).orderBy(desc("_version"))
            )
            latest_df = (
                changes.withColumn("_recency", version_rank)
                .where("_recency = 1")
                .drop("_recency")
            )
            df = latest_df.unionByName(
                df.join(changes.select(*self.key), self.key, "left_anti")
            )
        return df.where("NOT _deleted").select(*self.columns)
