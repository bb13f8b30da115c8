"""Parquet tables with atomic, idempotent writes.

Each write goes to a new subfolder, ``<version>-<label>``, and is committed once Spark adds the ``_SUCCESS`` marker.
This gives three guarantees without a transactional table format: atomicity (failed writes are invisible),
idempotency (a write is skipped if its label is already committed) and snapshot isolation (a DataFrame reflects the
table as of the time it was read). Files are never overwritten or deleted, and the cost of a write is proportional
to its own rows. Concurrent writers are not supported.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import takewhile
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from prefmatch.operators.joins import (
    filter_by_values,
    fits_broadcast,
    is_estimated_small,
    lookup,
    prefilter_by_keys,
)
from prefmatch.operators.layout import get_shuffle_task_count
from prefmatch.sources import folders, schemas
from prefmatch.sources.buckets import read_bucketed, write_bucketed

# Label of a write that contains the full table. It supersedes all earlier writes.
SNAPSHOT = "snapshot"

# Compaction threshold; reads open fewer writes than this. Keyed tables snapshot, ordered tables compact recent writes.
WRITES_PER_SNAPSHOT = 32

# The change type column of a KeyedTable write, and its values.
CHANGE = "_change"
INSERTED = "inserted"
UPDATED = "updated"
REPLACED = "replaced"
REMOVED = "removed"

_LABEL = r"[\w-]+"
_WRITE_FOLDER = re.compile(rf"([0-9]{{8}})-({_LABEL})")

# Label prefix of a partial compaction, followed by a version. It contains and supersedes all writes from that version on.
_BUNDLE = f"{SNAPSHOT}-since-"

_MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class _Write(NamedTuple):
    number: int
    label: str
    path: str

    @property
    def repeats_others(self) -> bool:
        return self.label.startswith(SNAPSHOT)

    @property
    def since(self) -> int:
        """The first version covered by a partial compaction. For any other write, its own version."""
        return (
            int(self.label.removeprefix(_BUNDLE))
            if self.label.startswith(_BUNDLE)
            else self.number
        )


@dataclass(frozen=True)
class Table:
    """An append-only table. A missing folder reads as an empty table.

    Pre-existing Parquet data in the folder, partitioned or not, is the table's initial data and must have the
    ``required`` columns. Rows from ``seed`` are also initial data. The seed's files are never modified, so a seeded
    table acts as a zero-copy clone.

    With ``order`` set, writes are compacted automatically and sorted by those columns to enable file skipping.
    With ``bucket_keys`` set, writes can be bucketed, and ``written`` preserves the bucketing for joins on those keys.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    seed: DataFrame | None = None
    ends_before: tuple[str, ...] = ()
    required: Sequence[str] = ()
    order: Sequence[str] = ()
    bucket_keys: Sequence[str] = ()

    def read(self) -> DataFrame:
        snapshot, deltas = self._live_writes()
        return self._base(snapshot).union(self._scan(deltas, self.schema))

    def append(self, rows: DataFrame, label: str, buckets: int = 0) -> None:
        """Append the rows, unless a write with this label is already committed.

        For rows already partitioned by ``bucket_keys``, pass the partition count as ``buckets`` to keep that layout.
        """
        if label.startswith(SNAPSHOT) or not re.fullmatch(_LABEL, label):
            raise ValueError(
                f"A label is made of letters, digits, '_' and '-', and is no {SNAPSHOT!r}: {label!r}"
            )
        if self.has(label):
            return
        if buckets:
            write_bucketed(
                rows, self._next_path(label), self.bucket_keys, buckets, **_MARK_SUCCESS
            )
        else:
            self._write(rows, label)
        self._bound_reads()

    def has(self, label: str) -> bool:
        return any(
            self._is_complete(write) for write in self._writes() if write.label == label
        )

    def was_written_to(self) -> bool:
        """Return whether the folder contains any write, committed or not, and so can't be read as plain Parquet."""
        return bool(self._writes())

    def last_label(self) -> str | None:
        data_writes = (
            write for write in reversed(self._writes()) if not write.repeats_others
        )
        return next(
            (write.label for write in data_writes if self._is_complete(write)), None
        )

    def written(self, *labels: str) -> DataFrame:
        """Return the rows of the committed writes with these labels."""
        writes = [
            write
            for write in self._writes()
            if write.label in labels and self._is_complete(write)
        ]
        if self.bucket_keys and len(writes) == 1:
            return read_bucketed(
                self.spark, writes[0].path, self._written_schema(), self.bucket_keys
            )
        return self._scan(writes, self._written_schema())

    def appended(self) -> DataFrame:
        """Return all appended rows, excluding the table's initial data."""
        return self.written(
            *{write.label for write in self._writes() if not write.repeats_others}
        )

    def before(self, *labels: str) -> Self:
        """Return a view of the table before the first write with any of these labels. Use it only for reads."""
        return replace(self, ends_before=labels)

    def snapshot_number(self) -> int:
        """Return the version of the latest snapshot, or 0 (the initial data) if there is none."""
        snapshot, _ = self._live_writes()
        return snapshot.number if snapshot else 0

    def snapshot(self, version: int) -> DataFrame:
        """Read the snapshot at a version returned by ``snapshot_number``."""
        return self._base(
            _Write(version, SNAPSHOT, self._path(version, SNAPSHOT))
            if version
            else None
        )

    def writes_after(self, version: int) -> Iterator[tuple[int, DataFrame]]:
        """Yield the version and rows of each later write, oldest first, skipping compactions and failed writes."""
        for write in self._writes():
            if (
                write.number > version
                and not write.repeats_others
                and self._is_complete(write)
            ):
                yield write.number, self._scan([write], self.schema)

    def compact(self, *order: str) -> None:
        """Compact the table into one snapshot. Sorting enables file skipping for filters on the sort columns."""
        order = order or self.order
        self._write(self.read().sort(*order) if order else self.read(), SNAPSHOT)

    def with_stored_columns(self) -> Self:
        """Return the table with its schema extended by any extra columns found in its files."""
        snapshot, deltas = self._live_writes()
        dfs = [self.spark.read.parquet(snapshot.path)] if snapshot else self._adopted()
        dfs += [self.spark.read.parquet(write.path) for write in deltas[-1:]]
        stored_fields = (field for df in dfs for field in df.schema)
        extra_columns = {
            field.name: field.dataType
            for field in stored_fields
            if field.name not in self._written_schema().names
        }
        return replace(self, schema=schemas.columns(self.schema, **extra_columns))

    def _written_schema(self) -> StructType:
        return self.schema

    def _bound_reads(self) -> None:
        """Run a tiered compaction of the latest writes once an ordered table reaches the threshold.

        Beyond the latest two, an older write is included only if it spans no more versions than those already
        selected. This keeps write amplification low.
        """
        if (
            not self.order
            or len(deltas := self._live_writes()[1]) < WRITES_PER_SNAPSHOT
        ):
            return
        to_compact = [deltas.pop(), deltas.pop()]
        while (
            deltas
            and deltas[-1].number - deltas[-1].since
            <= to_compact[0].number - to_compact[-1].since
        ):
            to_compact.append(deltas.pop())
        self._write(
            self._scan(to_compact, self.schema).sort(*self.order),
            f"{_BUNDLE}{to_compact[-1].since}",
        )

    def _path(self, version: int, label: str) -> str:
        return f"{self.folder}/{version:08d}-{label}"

    def _next_path(self, label: str) -> str:
        return self._path(
            max((write.number for write in self._writes()), default=0) + 1, label
        )

    def _write(self, rows: DataFrame, label: str) -> None:
        rows.write.options(**_MARK_SUCCESS).parquet(self._next_path(label))

    def _writes(self) -> list[_Write]:
        """List all writes, committed or not, oldest first."""
        matches = filter(
            None,
            map(
                _WRITE_FOLDER.fullmatch,
                folders.children(self.spark, self.folder, "[0-9]*"),
            ),
        )
        writes = sorted(
            _Write(int(match[1]), match[2], f"{self.folder}/{match[0]}")
            for match in matches
        )
        return list(
            takewhile(lambda write: write.label not in self.ends_before, writes)
        )

    def _is_complete(self, write: _Write) -> bool:
        return folders.exists(self.spark, f"{write.path}/_SUCCESS")

    def _live_writes(self) -> tuple[_Write | None, list[_Write]]:
        """Return the latest snapshot, if any, and its deltas: later committed writes not superseded by compaction."""
        deltas: list[_Write] = []
        for write in reversed(self._writes()):
            if (deltas and write.number >= deltas[0].since) or not self._is_complete(
                write
            ):
                continue
            if write.label == SNAPSHOT:
                return write, deltas
            deltas.insert(0, write)
        return None, deltas

    def _base(self, snapshot: _Write | None) -> DataFrame:
        """Return the base rows that deltas apply to: the snapshot if given, otherwise the initial data."""
        if snapshot:
            return self._scan([snapshot], self.schema)
        dfs = [*([] if self.seed is None else [self.seed]), *self._adopted()]
        if not dfs:
            return self._scan([], self.schema)
        return reduce(
            DataFrame.union, (_conform_to_schema(df, self.schema) for df in dfs)
        )

    def _adopted(self) -> list[DataFrame]:
        """Read the folder's pre-existing data. Partition values are read as strings to preserve leading zeros."""
        if folders.is_file(self.spark, self.folder):
            raise ValueError(
                f"{self.folder} is a single file. Put it into a folder of that name to write to it."
            )
        names = [
            name
            for name in folders.children(self.spark, self.folder)
            if not _WRITE_FOLDER.fullmatch(name)
        ]
        partitions = [name for name in names if "=" in name]
        dfs = []
        for name_group, options in (
            (partitions, {"basePath": self.folder}),
            (sorted({*names} - {*partitions}), {}),
        ):
            if paths := [
                f"{self.folder}/{folders.escape_glob(name)}" for name in name_group
            ]:
                dfs.append(self._read_adopted(paths, options))
                require_columns(dfs[-1], self.required, self.folder)
        return dfs

    def _read_adopted(
        self, paths: Sequence[str], options: Mapping[str, str]
    ) -> DataFrame:
        files_df = self.spark.read.parquet(*paths, recursiveFileLookup=True)
        discovered_columns = (
            self.spark.read.options(**options)
            .schema(files_df.schema)
            .parquet(*paths)
            .columns
        )
        partition_columns = dict.fromkeys(
            (name for name in discovered_columns if name not in files_df.columns),
            schemas.TEXT,
        )
        if not partition_columns:
            return files_df
        return (
            self.spark.read.options(**options)
            .schema(schemas.columns(files_df.schema, **partition_columns))
            .parquet(*paths)
        )

    def _scan(self, writes: Sequence[_Write], schema: StructType) -> DataFrame:
        if not writes:
            return _conform_to_schema(self.spark.range(0).limit(0), schema)
        return self.spark.read.schema(schema).parquet(*(write.path for write in writes))


@dataclass(frozen=True, kw_only=True)
class _MergeOnReadTable(Table):
    """A table whose writes are merged by key at read time.

    Snapshots are bucketed by key, so only the deltas need to be shuffled. Bucketing requires
    ``one_row_per_key``, since a hot key would skew its bucket.
    """

    keys: Sequence[str]
    one_row_per_key: bool = True

    def compact(self, *order: str) -> None:
        if not self.one_row_per_key:
            return super().compact(*order)
        buckets = get_shuffle_task_count(self.spark)
        rows = self.read().repartition(buckets, *self.keys)
        write_bucketed(
            rows, self._next_path(SNAPSHOT), self.keys, buckets, **_MARK_SUCCESS
        )

    def _bound_reads(self) -> None:
        if len(self._live_writes()[1]) >= WRITES_PER_SNAPSHOT:
            self.compact()

    def _base(self, snapshot: _Write | None) -> DataFrame:
        return (
            read_bucketed(self.spark, snapshot.path, self.schema, self.keys)
            if snapshot
            else super()._base(None)
        )


class KeyedTable(_MergeOnReadTable):
    """A table with last-write-wins semantics per key. Keys are never null."""

    def merge(
        self, updates: DataFrame, label: str, scope: DataFrame | None = None
    ) -> None:
        """Upsert rows by key. Columns missing from ``updates`` keep their stored values.

        Columns present in ``updates`` are overwritten, even with null. Keys must be unique. Pre-existing data is
        shuffled into a snapshot once, by the first merge whose keys are too large to broadcast.

        ``scope`` is a small DataFrame with all values of one key column in ``updates``. Only stored rows with those
        values are shuffled.
        """
        if self.has(label):
            return
        if self.rests_on_adopted_data() and not fits_broadcast(
            updates.select(*self.keys)
        ):
            self.compact()
        preserved_columns = [
            name for name in self.schema.names if name not in updates.columns
        ]
        merged = self._with_stored(updates, preserved_columns, scope)
        change_type = F.when(F.col(f"_stored.{CHANGE}") != REMOVED, UPDATED).otherwise(
            INSERTED
        )
        rows = merged.withColumns(
            {name: F.col("_stored")[name] for name in preserved_columns}
        )
        self.append(rows.select(*self.schema.names, change_type.alias(CHANGE)), label)

    def rests_on_adopted_data(self) -> bool:
        """Return whether reads still scan the folder's pre-existing data, which every large join has to shuffle."""
        return not self.snapshot_number() and bool(self._adopted())

    def replace(
        self, rows: DataFrame, label: str, clearing: DataFrame | None = None
    ) -> None:
        """Replace all stored rows for the keys in ``rows``, and delete any other keys listed in ``clearing``."""
        changes = rows.select(*self.schema.names, F.lit(REPLACED).alias(CHANGE))
        if clearing is not None:
            tombstones = clearing.select(*self.keys, F.lit(REMOVED).alias(CHANGE))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self.append(changes, label)

    def read(self) -> DataFrame:
        base, *deltas = self._layers()
        if not deltas:
            return base.select(*self.schema.names)
        keys = list(self.keys)
        changes = reduce(DataFrame.union, deltas)
        latest_layers = changes.groupBy(*keys).agg(F.max("_layer").alias("_newest"))
        if self.one_row_per_key:
            current_dfs = [base.join(changes, keys, "left_anti"), deltas[-1]]
        else:
            current_dfs = [lookup(base, latest_layers, keys, "left_anti"), deltas[-1]]
        if older_deltas := deltas[:-1]:
            current_dfs.append(
                lookup(
                    reduce(DataFrame.union, older_deltas), latest_layers, keys
                ).filter("_newest = _layer")
            )
        return reduce(
            DataFrame.union,
            (
                df.filter(_is_not_tombstone()).select(*self.schema.names)
                for df in current_dfs
            ),
        )

    def look_up(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Inner join ``rows`` to the table by key, adding the stored ``columns``. Shuffles the table at most once."""
        matched = self._with_stored(rows, columns).filter(
            F.col(f"_stored.{CHANGE}") != REMOVED
        )
        return matched.withColumns(
            {name: F.col("_stored")[name] for name in columns}
        ).drop("_stored")

    def stored_keys(self) -> DataFrame:
        """Return the key of each row. Merges flag inserted keys, so no join is needed if all deltas are merges."""
        snapshot, deltas = self._live_writes()
        changes = self._scan(deltas, self._written_schema())
        if not changes.filter(F.col(CHANGE).isin(REPLACED, REMOVED)).isEmpty():
            return self.read().select(*self.keys)
        inserted = changes.filter(F.col(CHANGE) == INSERTED)
        return (
            self._base(snapshot).select(*self.keys).union(inserted.select(*self.keys))
        )

    def _with_stored(
        self, rows: DataFrame, columns: Sequence[str], scope: DataFrame | None = None
    ) -> DataFrame:
        """Add a ``_stored`` struct with ``columns`` from the latest entry for each row's key, or null if none exists."""
        keys = list(self.keys)
        is_small = is_estimated_small(rows)
        base, *deltas = self._layers()
        sources = [(base, self.one_row_per_key and self.snapshot_number() > 0)]
        sources += [(reduce(DataFrame.union, deltas), False)] if deltas else []
        latest_entry = F.max_by(
            F.struct(CHANGE, *columns), F.struct("_layer", _is_not_tombstone())
        ).alias("_newer")
        joined = rows.withColumn("_stored", F.lit(None))
        for source_df, is_bucketed in sources:
            entries = prefilter_by_keys(filter_by_values(source_df, scope), rows, keys)
            # Keys rarely repeat within a file, so sort-based partial aggregation before the shuffle isn't worth it.
            latest_df = (
                (entries if is_bucketed else entries.repartition(*keys))
                .groupBy(*keys)
                .agg(latest_entry)
            )
            joined = joined.join(
                latest_df if is_small else latest_df.hint("merge"), keys, "left"
            )
            joined = joined.withColumn("_stored", F.coalesce("_newer", "_stored")).drop(
                "_newer"
            )
        return joined

    def _layers(self) -> list[DataFrame]:
        """Return the base and each delta, numbered in write order in the ``_layer`` column."""
        snapshot, deltas = self._live_writes()
        base = self._base(snapshot).withColumn(CHANGE, F.lit(INSERTED))
        dfs = [base, *(self._scan([write], self._written_schema()) for write in deltas)]
        return [df.withColumn("_layer", F.lit(index)) for index, df in enumerate(dfs)]

    def _written_schema(self) -> StructType:
        return schemas.columns(self.schema, **{CHANGE: schemas.TEXT})


@dataclass(frozen=True, kw_only=True)
class AggregateTable(_MergeOnReadTable):
    """A table with one row per key, whose other columns are aggregates (sum, max, etc.) over all merged rows.

    Merges don't need to read the table, so their cost is independent of its size.
    """

    combine: Mapping[str, Callable[[str], Column]]

    def merge(self, rows: DataFrame, label: str) -> None:
        self.append(self._combined(rows), label)

    def read(self) -> DataFrame:
        return self._combined(self.unfolded())

    def unfolded(self) -> DataFrame:
        """Return the stored partial aggregates, for callers that filter and then aggregate them anyway."""
        return super().read()

    def _combined(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(
            *(agg_func(name).alias(name) for name, agg_func in self.combine.items())
        )


def require_columns(rows: DataFrame, required: Sequence[str], path: str) -> None:
    """Raise ``ValueError`` if required columns are missing. A declared schema would silently fill them with nulls."""
    if missing := [name for name in required if name not in rows.columns]:
        raise ValueError(f"The data in {path} lacks the columns {', '.join(missing)}.")


def _conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast the rows to the schema, filling missing columns with null."""
    columns = [
        F.col(name) if name in rows.columns else F.lit(None) for name in schema.names
    ]
    return rows.select(
        [column.cast(field.dataType) for column, field in zip(columns, schema)]
    ).toDF(*schema.names)


def _is_not_tombstone() -> Column:
    """Return a condition that is true for KeyedTable data rows and false for tombstones of deleted keys."""
    return ~F.equal_null(CHANGE, F.lit(REMOVED))
