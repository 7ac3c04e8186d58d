"""Upsert and delete rows by key without rewriting or shuffling the rest of the table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from loanloom.operators.joins import keys_fit_broadcast, filter_by_keys
from loanloom.operators.relational import project_rename
from loanloom.sources.warehouse import TableLayout, Warehouse


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read warehouse table. It should be stored with a `TableLayout` that uses the same key.

    Changed keys are spread across all of a table's files, so copy-on-write would rewrite the whole table. Instead,
    every change, regardless of size, is committed atomically as a patch alongside the table. Readers apply the patches
    per bucket at scan time, until the table is next overwritten or `compact_patches` is called.

    The `keys` passed to a method may contain duplicates. Set `unique` if they are already distinct to avoid a shuffle.
    """

    warehouse: Warehouse
    name: str
    key: str

    def read(self) -> DataFrame:
        return self.warehouse.read(self.name, by_bucket=True)

    def rows_of(
        self, keys: DataFrame, filled: str | None = None, unique: bool = False
    ) -> DataFrame:
        """Return the rows matching `keys`, optionally only those where the column named by `filled` is non-null."""
        table_df = (
            self.warehouse.read_filled(self.name, filled) if filled else self.read()
        )
        return self._join(table_df, self._once_each(keys, unique), "left_semi")

    def rows_except(self, keys: DataFrame, unique: bool = False) -> DataFrame:
        return self._join(self.read(), self._once_each(keys, unique), "left_anti")

    def replace_keys(
        self,
        keys: DataFrame,
        df: DataFrame,
        label: str | None = None,
        unique: bool = False,
    ) -> None:
        """Replace all rows matching `keys` with `df`. Keys with no rows in `df` are deleted.

        Every row in `df` must have its key in `keys`. `df` may add new columns, which are null for all other rows.
        """
        if not keys.isEmpty():
            self.warehouse.patch(
                self.name, self.key, self._once_each(keys, unique), df, label
            )

    def _once_each(self, keys: DataFrame, unique: bool) -> DataFrame:
        ids = keys.select(self.key)
        return ids if unique else ids.distinct()

    def _join(self, table_df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        if (
            num_buckets := self.warehouse.info(self.name).buckets
        ) and not keys_fit_broadcast(keys):
            keys = keys.repartition(num_buckets, self.key).hint("shuffle_hash")
        return project_rename(table_df.join(keys, self.key, how), table_df.columns)


def compact_patches(warehouse: Warehouse) -> list[str]:
    """Compact every table that has patches, so readers no longer merge them. Returns the compacted table names."""
    patched_tables = {
        table: info
        for table in warehouse.tables()
        if (info := warehouse.info(table)).patches
    }
    for table, info in patched_tables.items():
        warehouse.replace(
            table,
            warehouse.read(table),
            TableLayout(info.key, info.partition_by),
            info.label,
        )
    return list(patched_tables)


def append_new(warehouse: Warehouse, table: str, df: DataFrame, key: str) -> None:
    """Idempotently append the distinct rows of `df` whose `key` is not already in the table."""
    new_df = df.distinct()
    if warehouse.exists(table):
        existing_keys = filter_by_keys(warehouse.read(table).select(key), df, key)
        new_df = project_rename(
            new_df.join(existing_keys, key, "left_anti"), df.columns
        )
    warehouse.append(table, new_df)
