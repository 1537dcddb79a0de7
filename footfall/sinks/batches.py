"""Incremental Parquet tables written in numbered, atomically committed batches.

A batch writes ``<table>/batch=<n>`` for one or more tables, then the marker ``commits/<n>``.
Readers see only committed batches, and a partially written batch is overwritten on retry. Assumes
a single writer. Date-partitioned tables also get index entries at ``dates/<table>/<date>/<n>``,
so the batches for a date can be found without listing every batch.
"""

from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall import storage
from footfall.sinks.tables import WrittenTable, write_table, write_tables

SNAPSHOT_INTERVAL = 32

_NO_DATE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class BatchStore:
    """A directory of tables that are committed together."""

    spark: SparkSession
    path: str

    def has(self, batch_id: int) -> bool:
        """Return whether a batch is committed."""
        return storage.exists(self.spark, f"{self.path}/commits/{batch_id}")

    def next_batch(self) -> int:
        """Return the first uncommitted batch ID, using exponential search to avoid a listing."""
        upper_bound = 0
        while self.has(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound), True, key=lambda batch_id: not self.has(batch_id)
        )

    def batches(self) -> range:
        """Return the committed batch IDs, which are contiguous from 0."""
        return range(self.next_batch())

    def commit(
        self, batch_id: int, tables: Mapping[str, DataFrame], rebalance: bool = True
    ) -> dict[str, WrittenTable]:
        """Atomically append a batch to ``tables``, partitioning by ``event_date`` where present."""

        def write_batch(rows: DataFrame, path: str) -> WrittenTable:
            partition_by = ["event_date"] if "event_date" in rows.columns else []
            return write_table(
                rows, f"{path}/batch={batch_id}", partition_by, rebalance=rebalance
            )

        if self.has(batch_id):
            raise ValueError(f"Batch {batch_id} of {self.path} is committed already")
        if batch_id > 0 and not self.has(batch_id - 1):
            raise ValueError(f"{self.path} lacks the batches before {batch_id}")
        written = write_tables(tables, self.path, write_batch)
        for table in (
            name for name, rows in tables.items() if "event_date" in rows.columns
        ):
            for partition_dir in storage.glob_paths(
                self.spark, f"{written[table].path}/event_date=*"
            ):
                day = partition_dir.rpartition("=")[2]
                storage.make_folder(
                    self.spark, f"{self.path}/dates/{table}/{day}/{batch_id}"
                )
        storage.touch(self.spark, f"{self.path}/commits/{batch_id}")
        return written

    def read(
        self, table: str, schema: str, batch_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Read all committed batches of a table, or only ``batch_ids``, with a ``batch`` column."""
        batch_ids = self.batches() if batch_ids is None else batch_ids
        return self._read(
            table, schema, [f"batch={batch_id}" for batch_id in batch_ids]
        )

    def read_dates(
        self, table: str, schema: str, dates: Iterable[date | None]
    ) -> DataFrame:
        """Read the committed rows for ``dates``. ``None`` selects the null date partition."""
        committed_ids = self.batches()
        root = f"{self.path}/{table}"
        partition_dirs = []
        for day in (day.isoformat() if day else _NO_DATE for day in dates):
            for index_path in storage.glob_paths(
                self.spark, f"{self.path}/dates/{table}/{day}/*"
            ):
                batch_id = int(index_path.rpartition("/")[2])
                partition_dir = f"batch={batch_id}/event_date={day}"
                # An index entry may be left over from an attempt that failed before committing.
                if batch_id in committed_ids and storage.exists(
                    self.spark, f"{root}/{partition_dir}"
                ):
                    partition_dirs.append(partition_dir)
        return self._read(table, schema, partition_dirs)

    def _read(
        self, table: str, schema: str, partition_dirs: Sequence[str]
    ) -> DataFrame:
        root = f"{self.path}/{table}"
        schema = f"{schema}, batch bigint"
        if not partition_dirs:
            return self.spark.createDataFrame([], schema).limit(0)
        paths = (f"{root}/{partition_dir}" for partition_dir in partition_dirs)
        return self.spark.read.schema(schema).option("basePath", root).parquet(*paths)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in a :class:`BatchStore` with one current row per key.

    A batch stores only changed rows, so upsert cost scales with the size of the change. Every
    ``snapshot_interval``-th batch is a full snapshot, which limits how many batches a reader merges.
    This table's directories older than the latest snapshot are never read again and can be expired.
    """

    name: str
    schema: str
    keys: tuple[str, ...]
    snapshot_interval: int = SNAPSHOT_INTERVAL

    def read(self, store: BatchStore) -> DataFrame:
        """Return the latest row for each key."""
        return self._current(self._versions(store))

    def upsert(
        self,
        store: BatchStore,
        batch_id: int,
        rows: DataFrame,
        **other_tables: DataFrame,
    ) -> None:
        """Upsert ``rows`` (one per key) and append to ``other_tables`` in the same commit."""
        if batch_id > 0 and batch_id % self.snapshot_interval == 0:
            updates_df = rows.withColumn("batch", F.lit(batch_id))
            rows = self._current(self._versions(store).unionByName(updates_df))
        store.commit(batch_id, {self.name: rows, **other_tables})

    def _versions(self, store: BatchStore) -> DataFrame:
        batch_ids = store.batches()
        snapshot_id = max(batch_ids[:: self.snapshot_interval], default=0)
        return store.read(self.name, self.schema, batch_ids[snapshot_id:])

    def _current(self, versions: DataFrame) -> DataFrame:
        row_num = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("batch"))
        )
        return (
            versions.withColumn("_age", row_num)
            .filter(F.col("_age") == 1)
            .drop("_age", "batch")
        )
