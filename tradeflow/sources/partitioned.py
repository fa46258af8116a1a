"""Tables with partition-level updates, used by corrections and streaming jobs.

Each partition has two slots. An update writes the affected partitions to their inactive slots and
then commits a snapshot of the active ones. An interrupted update therefore leaves the previous
version readable, reads are plain scans, and the folder count does not grow with each update.
Concurrent writers are not supported. A DataFrame read from a table stays valid for one more update.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    collect_set,
    concat,
    concat_ws,
    lit,
    lower,
    pmod,
    regexp_replace,
    xxhash64,
)
from pyspark.sql.types import StructType

from tradeflow.operators.joins import drop_rare_keys, keep_rare_keys
from tradeflow.runtime import files
from tradeflow.runtime.scratch import materialize
from tradeflow.runtime.session import default_settings
from tradeflow.runtime.sizing import materialize_if_large
from tradeflow.sources.published import register_table_folder

# Partition for rows that are not expected to be updated, regardless of their partition values.
IDLE = "resting"

_SLOTS = (0, 1)

# Listing a few hundred folders on the driver is faster than launching a parallel listing job.
_DRIVER_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512"
}


def partition_by_values(*columns: str) -> Column:
    """Build a partition name from the combined values of low-cardinality ``columns``."""
    raw_name = lower(concat_ws("-", lit("of"), *columns))
    return regexp_replace(raw_name.substr(1, 40), "[^a-z0-9-]", "_")


def partition_by_hash(column: str, n_partitions: int) -> Column:
    """Build a partition name by hashing a column of any cardinality into ``n_partitions`` buckets."""
    return concat(lit("bucket-"), pmod(xxhash64(column), lit(n_partitions)))


@dataclass(frozen=True)
class Snapshot:
    """Table metadata at version ``number``, with each partition's active slot and last update.

    ``stamp`` is a writer-defined identifier of the table's source, and ``progress`` is the writer's
    count of how much of that source has been applied.
    """

    schema: str
    stamp: str | None
    number: int = 0
    progress: int = 0
    slots: dict[str, int] = field(default_factory=dict)
    updated_in: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table partitioned by the ``partition`` expression, which only writers need.

    With ``gather``, rows are rebalanced to produce few files per partition. Otherwise the write
    skips the shuffle, and each task writes one file for each table partition in its data.
    """

    spark: SparkSession
    folder: str
    partition: Column | None = None
    gather: bool = True

    def create(
        self,
        df: DataFrame,
        stamp: str | None = None,
        progress: int = 0,
        resting: DataFrame | None = None,
    ) -> None:
        """Write the initial data of a table that has no snapshot yet.

        Additional rows in ``resting`` are written to the ``IDLE`` partition without a shuffle and
        are not rewritten by updates to other keys. Their missing columns are read as null.
        """
        if self.current() is not None:
            raise FileExistsError(f"there is a table in {self.folder} already")
        register_table_folder(self.spark, self.folder)
        self._write(self._placed(df, slot=lit(0)), overwrite="static")
        if resting is not None:
            resting.write.parquet(f"{self._data}/slot=0/part={IDLE}")
        folder_names = files.list_child_names(self.spark, f"{self._data}/slot=0")
        slots = dict.fromkeys((name.removeprefix("part=") for name in folder_names), 0)
        empty_snapshot = Snapshot(df.schema.json(), stamp)
        self._commit(empty_snapshot, touched=slots, written=slots, progress=progress)

    def upsert(
        self,
        updates_df: DataFrame,
        key_columns: Sequence[str],
        deletes_df: DataFrame | None = None,
        progress: int = 0,
        spares_resting: bool = False,
    ) -> None:
        """Delete all rows whose key is in ``updates_df`` or ``deletes_df``, then insert the updates.

        The key must determine the partition. Only the affected partitions are rewritten, unless a
        key matches a row in ``IDLE``, in which case all idle rows move to their regular partitions.
        Set ``spares_resting`` to skip scanning the idle rows when it is known that no key matches.
        """
        if (snapshot := self.current()) is None:
            self.create(updates_df, progress=progress)
            return
        updates_df = materialize(updates_df, "changes")
        keys_df = updates_df.select(*key_columns)
        if deletes_df is not None:
            keys_df = keys_df.union(deletes_df.select(*key_columns))
        keys_df = materialize_if_large(keys_df.distinct(), key_columns)
        self._update(
            snapshot,
            keys_df,
            updates_df,
            progress,
            deletes_df is not None,
            spares_resting,
        )

    def replace_keys(
        self, keys_df: DataFrame, updates_df: DataFrame, progress: int = 0
    ) -> None:
        """Like :meth:`upsert`, given a deduplicated ``keys_df`` covering all keys in ``updates_df``.

        The updates are computed once, during the write, and are not materialized to scratch space.
        """
        if (snapshot := self.current()) is None:
            self.create(updates_df, progress=progress)
        else:
            self._update(snapshot, keys_df, updates_df, progress, may_empty=True)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally only ``partitions``, which may include ``IDLE``."""
        if (snapshot := self.current()) is None:
            raise FileNotFoundError(f"no finished table in {self.folder}")
        reader = self.spark.read.schema(
            StructType.fromJson(json.loads(snapshot.schema))
        )
        with default_settings(self.spark, _DRIVER_LISTING_SETTINGS):
            return reader.parquet(
                *self._locations(snapshot, partitions), recursiveFileLookup=True
            )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the names of the partitions that the rows of ``df`` belong to."""
        return {name for (name,) in df.select(self.partition).distinct().collect()}

    def current(self) -> Snapshot | None:
        """Return the latest committed snapshot, or None if there is none."""
        paths = (
            path
            for path in map(self._commit_path, _SLOTS)
            if files.exists(self.spark, path)
        )
        snapshots = (
            Snapshot(**json.loads(files.read_text(self.spark, path))) for path in paths
        )
        return max(snapshots, key=lambda snapshot: snapshot.number, default=None)

    @property
    def _data(self) -> str:
        # The underscore hides the folder from external readers, which would otherwise read both slots.
        return f"{self.folder}/_slots/data"

    def _locations(
        self, snapshot: Snapshot, partitions: Collection[str] | None
    ) -> list[str]:
        return [
            f"{self._data}/slot={slot}/part={name}"
            for name, slot in snapshot.slots.items()
            if partitions is None or name in partitions
        ]

    def _update(
        self,
        base_snapshot: Snapshot,
        keys_df: DataFrame,
        updates_df: DataFrame,
        progress: int,
        may_empty: bool,
        spares_resting: bool = False,
    ) -> None:
        touched = self.partitions_of(keys_df)
        if IDLE in base_snapshot.slots and not spares_resting:
            idle_df = self.read([IDLE])
            if keep_rare_keys(idle_df, keys_df, keys_df.columns).count():
                touched |= {IDLE, *self.partitions_of(idle_df)}
        merged_df = drop_rare_keys(
            self.read(touched), keys_df, keys_df.columns
        ).unionByName(updates_df)

        first_slot_partitions = [
            name for name in touched if base_snapshot.slots.get(name) == 0
        ]
        output_df = self._placed(
            merged_df, slot=self.partition.isin(first_slot_partitions).cast("int")
        )
        if may_empty:
            observation = Observation()
            self._write(
                output_df.observe(observation, collect_set("part").alias("parts")),
                "dynamic",
            )
            nonempty_partitions = observation.get["parts"]
        else:
            self._write(output_df, overwrite="dynamic")
            nonempty_partitions = touched - {IDLE}
        written = {
            name: int(name in first_slot_partitions) for name in nonempty_partitions
        }
        self._commit(base_snapshot, touched, written, progress)

    def _placed(self, df: DataFrame, slot: Column) -> DataFrame:
        output_df = df.withColumns({"slot": slot, "part": self.partition})
        return output_df.hint("rebalance", "part") if self.gather else output_df

    def _write(self, df: DataFrame, overwrite: str) -> None:
        writer = df.write.partitionBy("slot", "part").mode("overwrite")
        writer.option("partitionOverwriteMode", overwrite).parquet(self._data)

    def _commit(
        self,
        base_snapshot: Snapshot,
        touched: Collection[str],
        written: dict[str, int],
        progress: int,
    ) -> None:
        version = base_snapshot.number + 1
        unchanged_slots = {
            name: slot
            for name, slot in base_snapshot.slots.items()
            if name not in touched
        }
        new_snapshot = replace(
            base_snapshot,
            number=version,
            progress=progress,
            slots=unchanged_slots | written,
            updated_in=base_snapshot.updated_in | dict.fromkeys(touched, version),
        )
        path = self._commit_path(version % len(_SLOTS))
        files.replace(self.spark, path, json.dumps(asdict(new_snapshot)).encode())

    def _commit_path(self, slot: int) -> str:
        return f"{self.folder}/_SNAPSHOT_{slot}.json"
