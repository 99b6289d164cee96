"""Output folders of versioned Parquet tables with atomic multi-table commits.

A job writes new files alongside the existing ones and then creates a commit marker::

    <folder>/<table>/era=<era>/version=<version>/part-*.parquet
    <folder>/<table>/date=<day>/era=<era>/version=<version>/part-*.parquet
    <folder>/_commits/era=<era>/version=<version>

Readers see only committed versions, so an interrupted job leaves earlier tables readable and a
rerun creates no duplicates. Files are never overwritten or deleted. Each folder supports a single
writer at a time. An era partition groups 100 commits, so the latest version can be found without
listing all earlier ones.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import cache
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.session import map_concurrently
from halfstar.sources.folders import Folder


@dataclass(frozen=True)
class Table:
    """Storage settings for a table. A plain name denotes a table fully replaced by each write.

    ``schema`` allows the table to be read as empty before the first write. If ``appended``, each
    write appends rows. If ``by_day``, the table is partitioned by its ``day`` column and a write
    affects only the partitions present in the data.
    """

    name: str
    schema: str | None = None
    appended: bool = False
    by_day: bool = False

    @classmethod
    def of(cls, table: "Table | str") -> "Table":
        return cls(table) if isinstance(table, str) else table


@dataclass(frozen=True)
class Store:
    """The committed tables of one output folder."""

    spark: SparkSession
    path: str

    def read(self, table: Table | str, days: Iterable[date] | None = None) -> DataFrame:
        """Read a table as of the latest commit, optionally pruning date partitions to ``days``."""
        table = Table.of(table)
        folders = [f"{self.path}/{table.name}"]
        if table.by_day:
            selected_days = self.days(table) if days is None else sorted(set(days))
            folders = [f"{self.path}/{table.name}/date={day}" for day in selected_days]
        paths = [
            _get_version_path(folder, version)
            for folder, versions in zip(folders, self._committed(*folders))
            for version in islice(versions, None if table.appended else 1)
        ]
        if paths:
            reader = (
                self.spark.read.schema(table.schema)
                if table.schema
                else self.spark.read
            )
            return reader.parquet(*paths)
        if table.schema is None:
            raise FileNotFoundError(
                f"{self.path} holds no finished table {table.name!r}"
            )
        return self.spark.createDataFrame([], table.schema).limit(0)

    def has(self, table: Table | str) -> bool:
        """Return whether a table without date partitions has a committed version."""
        return bool(self.version_of(table))

    def version_of(self, table: Table | str) -> str:
        """Return the latest version of a table without date partitions, or "" if there is none.

        Version strings sort in commit order.
        """
        (versions,) = self._committed(f"{self.path}/{Table.of(table).name}")
        return next(versions, "")

    def days(self, table: Table) -> list[date]:
        """List the table's partition dates."""
        names = Folder(self.spark, f"{self.path}/{table.name}").names("date=")
        return [date.fromisoformat(name) for name in names]

    def last_commit(self) -> int | None:
        """Return the latest commit number, or None if there are no commits."""
        version = self.version_of("_commits")
        return get_commit_number(version) if version else None

    @contextmanager
    def commit(self) -> Iterator["Commit"]:
        """Atomically commit all writes made inside the block if it exits without an error."""
        last_number = self.last_commit()
        commit = Commit(
            self,
            f"{0 if last_number is None else last_number + 1:012d}-{uuid.uuid4().hex[:12]}",
        )
        yield commit
        commit.finish()

    def publish(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Replace the named tables in one commit and return DataFrames that read them back."""
        with self.commit() as commit:
            return commit.write_all(tables)

    def _committed(self, *folders: str) -> list[Iterator[str]]:
        """Return a lazy iterator over each folder's committed versions, newest first."""

        @cache
        def list_versions(folder: str, era: str) -> set[str]:
            return set(Folder(self.spark, f"{folder}/era={era}").names("version="))

        def iter_committed_versions(folder: str) -> Iterator[str]:
            for era in reversed(Folder(self.spark, folder).names("era=")):
                committed = list_versions(folder, era) & list_versions(
                    f"{self.path}/_commits", era
                )
                yield from sorted(committed, reverse=True)

        return [iter_committed_versions(folder) for folder in folders]


@dataclass(frozen=True)
class Commit:
    """A set of staged writes. ``store`` reads the previous snapshot until they are committed."""

    store: Store
    version: str

    def write(
        self, table: Table | str, rows: DataFrame, clear: Iterable[date] = ()
    ) -> DataFrame:
        """Stage ``rows`` and return a DataFrame that reads them back.

        For a date-partitioned table, ``rows`` is returned unchanged. Partitions listed in
        ``clear`` are replaced even if ``rows`` has no data for them.
        """
        table, spark = Table.of(table), self.store.spark
        folder = f"{self.store.path}/{table.name}"
        if not table.by_day:
            rows.write.parquet(_get_version_path(folder, self.version))
            return spark.read.schema(rows.schema).parquet(
                _get_version_path(folder, self.version)
            )
        partition_spec = {
            "date": F.col("day"),
            "era": _get_era_partition(self.version),
            "version": self.version,
        }
        output_df = rows.withColumns(
            {name: F.lit(value) for name, value in partition_spec.items()}
        )
        output_df.hint("rebalance", "date").write.parquet(
            folder, "append", list(partition_spec)
        )
        for day in clear:
            Folder(
                spark, _get_version_path(f"{folder}/date={day}", self.version)
            ).create()
        return rows

    def write_all(
        self, tables: dict[Table | str, DataFrame]
    ) -> dict[Table | str, DataFrame]:
        """Write independent tables concurrently and return the result of ``write`` for each."""
        written_dfs = map_concurrently(
            self.store.spark, lambda item: self.write(*item), tables.items()
        )
        return dict(zip(tables, written_dfs))

    def finish(self) -> None:
        """Create the marker that makes the writes visible. Called by ``Store.commit`` on exit."""
        Folder(
            self.store.spark,
            _get_version_path(f"{self.store.path}/_commits", self.version),
        ).create()


def get_commit_number(version: str) -> int:
    """Parse the zero-based commit number from a version string."""
    return int(version.partition("-")[0])


def _get_era_partition(version: str) -> str:
    return f"{get_commit_number(version) // 100:010d}"


def _get_version_path(folder: str, version: str) -> str:
    return f"{folder}/era={_get_era_partition(version)}/version={version}"
