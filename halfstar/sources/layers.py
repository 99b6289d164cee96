"""Merge-on-read tables, which accept small updates without rewriting a large base table.

Updates accumulate in a change table, ``<name>_changes``, which is merged at read time. Once the
cumulative cost of rewriting the changes approaches that of a full rewrite, they are compacted
into the base table.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from halfstar.sources.store import Commit, Store, get_commit_number


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table that uses ``apply`` to merge newer rows into older ones.

    Overwriting the base table discards its pending changes.
    """

    name: str
    apply: Callable[[DataFrame, DataFrame], DataFrame]

    def read(self, store: Store) -> DataFrame:
        """Read the base table merged with all committed changes."""
        base_df = store.read(self.name)
        changes_df = self._pending(store)
        return base_df if changes_df is None else self.apply(base_df, changes_df)

    def update(self, commit: Commit, updates_df: DataFrame) -> None:
        """Merge ``updates_df``, which must have unique keys, as part of a commit."""
        store = commit.store
        pending_df = self._pending(commit.store)
        changes_df = (
            updates_df if pending_df is None else self.apply(pending_df, updates_df)
        )
        changes_df = commit.write(self._changes, changes_df)
        commits_since_base = get_commit_number(commit.version) - get_commit_number(
            store.version_of(self.name)
        )
        base_df = store.read(self.name)
        if changes_df.count() * commits_since_base >= 2 * base_df.count():
            commit.write(self.name, self.apply(base_df, changes_df))

    @property
    def _changes(self) -> str:
        return f"{self.name}_changes"

    def _pending(self, store: Store) -> DataFrame | None:
        has_pending_changes = store.version_of(self._changes) > store.version_of(
            self.name
        )
        return store.read(self._changes) if has_pending_changes else None
