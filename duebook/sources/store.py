"""Commit changes to multiple Parquet tables atomically.

A job writes new Parquet directories and then one small manifest, ``versions/<number>.json``, that
lists the directories of every table. Readers use the latest manifest, so they never see partial
writes from a failed job. Nothing is overwritten or deleted, and earlier versions stay readable.
A store supports only one writer at a time.

Each table is plain Parquet, range-partitioned by id. Updates rewrite only the affected partitions,
and reads scan the directories listed in the manifest.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from duebook.ledger import Ledger, to_stored
from duebook.plans.concurrency import run_concurrently
from duebook.plans.frames import empty_dataframe, get_schema_ddl, conform_to_schema
from duebook.plans.scratch import scratch_scope
from duebook.schema import SIDES, TABLES, Entity, Table
from duebook.sources.files import table_path
from duebook.sources.paths import SharedPath

# Suits mostly sequential ids. Increase it for ledgers with sparse ids.
IDS_PER_PARTITION = 2**24
_ID_RANGE_COLUMN = "id_range"
_LEDGER_ID_COLUMNS = {table.name: table.id for table in TABLES}


class Run(NamedTuple):
    """Idempotency key for a job run, so that a retry can detect it was already published.

    ``latest_only`` drops the job's earlier run ids, since a stream never retries older batches.
    """

    job: str
    id: str
    latest_only: bool = False


@dataclass(frozen=True)
class StoredTable:
    """Table metadata mapping each ``id_column`` range to its directories.

    A table without an id column has a single partition. A ``borrowed`` table references an
    external directory and is copied into the store on publish.
    """

    schema: str
    id_column: str | None = None
    ids_per_partition: int = IDS_PER_PARTITION
    partitions: dict[str, list[str]] = field(default_factory=dict)
    borrowed: bool = False

    @property
    def folders(self) -> list[str]:
        return [folder for folders in self.partitions.values() for folder in folders]

    def read(self, spark: SparkSession) -> DataFrame:
        if not self.folders:
            return empty_dataframe(spark, self.schema)
        return spark.read.schema(self.schema).parquet(*self.folders)

    def only(self, partition_ids: Iterable[str]) -> StoredTable:
        return replace(
            self,
            partitions={
                n: self.partitions[n] for n in partition_ids if n in self.partitions
            },
        )

    def apart_from(self, other: StoredTable | None) -> StoredTable:
        """Exclude directories shared with ``other``, which are identical in both versions."""
        shared = set(other.folders if other else ())
        unshared = {
            n: [f for f in folders if f not in shared]
            for n, folders in self.partitions.items()
        }
        return replace(self, partitions=unshared)

    def range_of_row(self) -> Column:
        return expr(f"coalesce({self.id_column or 0} DIV {self.ids_per_partition}, 0)")


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with ``rows``."""

    table: str
    rows: DataFrame


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to the table without rewriting existing data."""

    table: str
    rows: DataFrame

    def revise(self, existing_df: DataFrame) -> DataFrame:
        return existing_df.unionByName(self.rows)


@dataclass(frozen=True)
class Rewrite:
    """Rewrite the partitions containing the ids in ``touched`` by applying ``revise`` to them."""

    table: str
    touched: DataFrame
    revise: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Upsert:
    """Upsert ``rows`` by ``key``. The input is scanned several times.

    Rows whose key is in ``stale`` are deleted even if they have no replacement. A new table is
    partitioned by the first key column, if that is an id.
    """

    table: str
    rows: DataFrame
    key: list[str]
    stale: DataFrame | None = None

    @property
    def touched(self) -> DataFrame:
        keys = self.rows.select(*self.key)
        return (
            keys
            if self.stale is None
            else keys.unionByName(self.stale.select(*self.key))
        )

    def revise(self, existing_df: DataFrame) -> DataFrame:
        return existing_df.join(self.touched, self.key, "left_anti").unionByName(
            self.rows
        )


Change = Replace | Append | Rewrite | Upsert


def _split_by_table(entity: Entity, df: DataFrame) -> dict[Table, DataFrame]:
    return {table: to_stored(df, table) for table in TABLES if table.entity is entity}


def build_replacements(entity: Entity, df: DataFrame) -> list[Change]:
    """Build changes that overwrite both of an entity's ledger tables with side-neutral rows."""
    return [
        Replace(table.name, table_df)
        for table, table_df in _split_by_table(entity, df).items()
    ]


def build_inserts(entity: Entity, df: DataFrame) -> list[Change]:
    """Build changes that append side-neutral rows to the ledger table for their side."""
    return [
        Append(table.name, table_df)
        for table, table_df in _split_by_table(entity, df).items()
    ]


def build_upserts(entity: Entity, df: DataFrame) -> list[Change]:
    """Build changes that upsert side-neutral rows into the ledger tables by id."""
    return [
        Upsert(table.name, table_df, [table.id])
        for table, table_df in _split_by_table(entity, df).items()
    ]


@dataclass
class Version:
    """A consistent snapshot of all tables. ``runs`` maps each job's run ids to their versions."""

    spark: SparkSession
    number: int
    tables: dict[str, StoredTable]
    runs: dict[str, dict[str, int]]

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table. If it is missing and ``schema`` is given, return an empty DataFrame."""
        if name in self.tables:
            return self.tables[name].read(self.spark)
        if schema is None:
            raise LookupError(f"version {self.number} has no table {name}")
        return empty_dataframe(self.spark, schema)

    def includes(self, run: Run) -> bool:
        """Return whether ``run`` published this version or an earlier one."""
        return run.id in self.runs.get(run.job, {})

    def ledger(self, sides: Sequence[str] = SIDES) -> Ledger:
        """Return a snapshot of the ledger tables, unaffected by later writes to a draft."""
        snapshot = replace(self, tables=dict(self.tables))
        return Ledger.from_tables(lambda table: snapshot.read(table.name), sides)

    def newest(self) -> Ledger:
        """Return each ledger table's highest id partition, which is enough to generate new ids."""

        def read_last_partition(table: Table) -> DataFrame:
            stored = tables[table.name]
            return stored.only(sorted(stored.partitions, key=int)[-1:]).read(self.spark)

        tables = dict(self.tables)
        return Ledger.from_tables(read_last_partition)


@dataclass
class Draft(Version):
    """The next, uncommitted version. Its writes are visible only to itself until published."""

    root: str
    ids_per_partition: int

    def write(self, *changes: Change) -> None:
        """Write changes to distinct tables concurrently."""
        names = [change.table for change in changes]
        if len(set(names)) < len(names):
            raise ValueError(f"one write can change a table only once: {names}")
        external_names = [
            name
            for name, table in self.tables.items()
            if table.borrowed and name not in names
        ]
        changes += tuple(Replace(name, self.read(name)) for name in external_names)
        stored = run_concurrently(
            self.spark, *(partial(self._store, change) for change in changes)
        )
        self.tables.update(zip(names + external_names, stored))

    def compact(self) -> None:
        """Compact each partition fragmented by appends into a single directory."""
        for name, table in self.tables.items():
            if fragmented := {
                n for n, folders in table.partitions.items() if len(folders) > 1
            }:
                unchanged = table.only(table.partitions.keys() - fragmented)
                self.tables[name] = self._add(
                    name, unchanged, table.only(fragmented).read(self.spark)
                )

    def publish(self, run: Run | None = None) -> Version:
        """Atomically commit all staged writes as a new version."""
        self.write()
        runs = dict(self.runs)
        if run:
            previous_runs = {} if run.latest_only else runs.get(run.job, {})
            runs[run.job] = {**previous_runs, run.id: self.number}
        tables = {name: asdict(table) for name, table in self.tables.items()}
        manifest = json.dumps({"tables": tables, "runs": runs}, indent=1)
        _manifest_path(self.spark, self.root, self.number).create_text(manifest)
        return Version(self.spark, self.number, dict(self.tables), runs)

    def _store(self, change: Change) -> StoredTable:
        name = change.table
        existing = self.tables.get(change.table)
        if existing is None or isinstance(change, Replace):
            new_table = StoredTable(
                get_schema_ddl(change.rows), _id_column(change), self.ids_per_partition
            )
            return self._add(
                name, new_table, change.rows, gather=bool(new_table.id_column)
            )
        if existing.borrowed:
            updated_df = change.revise(existing.read(self.spark))
            return self._store(
                Replace(name, conform_to_schema(updated_df, existing.schema))
            )
        if isinstance(change, Append):
            return self._add(name, existing, change.rows, gather=False)
        # Collects at most one value per table partition to the driver.
        partition_ids = change.touched.select(existing.range_of_row()).distinct()
        affected = {str(n) for (n,) in partition_ids.collect()}
        if not affected:
            return existing
        updated_df = change.revise(existing.only(affected).read(self.spark))
        return self._add(
            name, existing.only(existing.partitions.keys() - affected), updated_df
        )

    def _add(
        self, name: str, target: StoredTable, df: DataFrame, gather: bool = True
    ) -> StoredTable:
        """Append ``df`` as new directories. ``gather`` rebalances it first to avoid small files."""
        root = f"{self.root}/{name}/v{self.number}-{uuid.uuid4().hex}"
        df = conform_to_schema(df, target.schema).withColumn(
            _ID_RANGE_COLUMN, target.range_of_row()
        )
        if gather:
            df = df.hint("rebalance", *([_ID_RANGE_COLUMN] if target.id_column else []))
        df.write.partitionBy(_ID_RANGE_COLUMN).parquet(root)
        partitions = dict(target.partitions)
        for folder in SharedPath(self.spark, root).subfolders():
            partition_id = folder.removeprefix(f"{_ID_RANGE_COLUMN}=")
            partitions[partition_id] = [
                *partitions.get(partition_id, []),
                f"{root}/{folder}",
            ]
        return replace(target, partitions=partitions)


def _id_column(change: Change) -> str | None:
    if (
        isinstance(change, Upsert)
        and dict(change.rows.dtypes)[change.key[0]] == "bigint"
    ):
        return change.key[0]
    return _LEDGER_ID_COLUMNS.get(change.table)


def _manifest_path(spark: SparkSession, root: str, number: int) -> SharedPath:
    return SharedPath(spark, f"{root}/versions/{number:010d}.json")


class TableStore:
    """A versioned table store rooted at one directory.

    Until the first version is published, the store is empty or exposes the ledger at ``origin``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        origin: str | None = None,
        ids_per_partition: int = IDS_PER_PARTITION,
    ) -> None:
        self.spark = spark
        self.root = str(SharedPath(spark, folder))
        self._origin = origin
        self._ids_per_partition = ids_per_partition

    def current(self) -> Version:
        """Return the latest published version."""

        def is_missing(number: int) -> bool:
            return not _manifest_path(self.spark, self.root, number).exists()

        # Versions are contiguous, so exponential search avoids listing an ever-growing directory.
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return self.version(bisect_left(range(1, upper_bound), True, key=is_missing))

    def version(self, number: int) -> Version:
        if number == 0:
            tables = (
                _reference_external_tables(self.spark, self._origin)
                if self._origin
                else {}
            )
            return Version(self.spark, 0, tables, {})
        manifest = json.loads(_manifest_path(self.spark, self.root, number).read_text())
        tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        return Version(self.spark, number, tables, manifest["runs"])

    def draft(self) -> Draft:
        """Create a draft of the next version from the current one."""
        base = self.current()
        return Draft(
            self.spark,
            base.number + 1,
            base.tables,
            base.runs,
            self.root,
            self._ids_per_partition,
        )

    def apply(
        self, job: Callable[..., None], *inputs: object, run: Run | None = None
    ) -> Version:
        """Call ``job(draft, *inputs)`` and publish its writes only if it succeeds.

        If ``run`` was already published, skip the job and return that run's version.
        """
        draft = self.draft()
        if run and draft.includes(run):
            return self.version(draft.runs[run.job][run.id])
        with scratch_scope():
            job(draft, *inputs)
        return draft.publish(run)


def _reference_external_tables(
    spark: SparkSession, folder: str
) -> dict[str, StoredTable]:
    paths = {table: SharedPath(spark, table_path(folder, table)) for table in TABLES}
    external_tables = {
        table.name: StoredTable(
            table.schema, partitions={"0": [str(path)]}, borrowed=True
        )
        for table, path in paths.items()
        if path.exists()
    }
    if not external_tables:
        raise FileNotFoundError(f"{folder} holds no ledger table")
    return external_tables


def attach_ledger(draft: Draft, folder: str) -> None:
    """Attach the ledger tables in ``folder`` to the draft, to be copied into the store."""
    draft.tables.update(_reference_external_tables(draft.spark, folder))


def write_ledger(
    draft: Draft, ledger: Ledger, tables: Sequence[Table] = TABLES
) -> None:
    """Overwrite the given ledger tables, by default all six."""
    draft.write(*(Replace(table.name, ledger.table(table)) for table in tables))
