"""Named tables, stored as Parquet under one root folder and registered in the session's catalog."""

import json
import logging
import math
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import partial
from posixpath import basename

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from loanloom.operators.joins import keys_fit_broadcast
from loanloom.operators.lineage import new_scratch_path
from loanloom.operators.relational import project_rename, union_by_name
from loanloom.operators.sizing import estimate_input_bytes
from loanloom.session import run_concurrently, get_shuffle_partitions
from loanloom.sources import catalog, hadoop

_INFO_FILES_GLOB = "[ab]/_info/*.json"
# A partitioned table has one file per partition and bucket, so smaller tables use fewer buckets to avoid small files.
_TASKS_PER_PARTITIONED_BUCKET = 8
_BUCKET_BYTES = 64 << 20
# Keyed tables mostly hold hex ids and keys, which compress poorly with Snappy.
_KEYED_COMPRESSION = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

# Merge-on-read: the base rows of unpatched keys, plus the rows from the latest patch of each patched key.
_PATCHED_ROWS_SQL = """
    SELECT {hint} {columns} FROM {base} AS stored
    LEFT ANTI JOIN (SELECT {to_buckets} replaced_key FROM {patches} WHERE patch <= {count} AND {key} IS NULL) AS later
    ON later.replaced_key = stored.{key}
    UNION ALL
    SELECT {columns} FROM {patches} WHERE patch = {count} AND {key} IS NOT NULL
"""
_EARLIER_PATCH_ROWS_SQL = """
    UNION ALL
    SELECT {hint} {columns} FROM (SELECT * FROM {patches} WHERE patch < {count} AND {key} IS NOT NULL) AS earlier
    LEFT ANTI JOIN (SELECT replaced_key, patch FROM {patches} WHERE patch BETWEEN 2 AND {count}) AS later
    ON later.replaced_key = earlier.{key} AND later.patch > earlier.patch
"""

log = logging.getLogger(__name__)


class MissingTableError(LookupError):
    """Raised when a table has no committed version."""


@dataclass(frozen=True)
class TableLayout:
    """A table's partitioning and bucketing.

    Attributes:
        key: the bucketing column. A merge on it does not shuffle the table.
        partition_by: the partition columns. Filters on them benefit from partition pruning.
        buckets: the bucket count for data that is already clustered, e.g. by `repartition_for_layout`.
            If set, the write skips the shuffle.
    """

    key: str | None = None
    partition_by: Sequence[str] = ()
    buckets: int = 0


@dataclass(frozen=True)
class TableInfo:
    """Table metadata. It is written after the data it describes, so it also serves as the commit marker.

    `version` counts full overwrites, and `patches` counts the changes by `key` since the last overwrite. `label` is an
    optional lineage tag in which the writing job can record its inputs.
    """

    columns: dict[str, str]
    partition_by: Sequence[str] = ()
    attached_path: str | None = None
    subfolder: str = ""
    version: int = 0
    key: str | None = None
    buckets: int = 0
    patches: int = 0
    label: str | None = None

    @property
    def patch_columns(self) -> dict[str, str]:
        return self.columns | {"replaced_key": self.columns[self.key], "patch": "int"}

    @property
    def needs_view(self) -> bool:
        """Whether a view is needed to apply patches or restore column order (the catalog puts partition columns last)."""
        trailing_columns = list(self.columns)[
            len(self.columns) - len(self.partition_by) :
        ]
        return self.patches > 0 or trailing_columns != list(self.partition_by)

    def definition(self, location: str) -> str:
        return catalog.definition(
            self.columns, location, self.partition_by, self.key, self.buckets
        )

    def rows(self, base: str, patches: str, by_bucket: bool = False) -> str:
        """Build the SQL query for the table's current rows from its `base` and `patches` relations.

        With `by_bucket`, the patched keys are repartitioned to match the base table's buckets and hash joined, which
        avoids shuffling and sorting the base table.
        """
        patched_sql = _PATCHED_ROWS_SQL + (
            _EARLIER_PATCH_ROWS_SQL if self.patches > 1 else ""
        )
        return (patched_sql if self.patches else "SELECT {columns} FROM {base}").format(
            columns=", ".join(f"`{name}`" for name in self.columns),
            key=self.key,
            base=base,
            patches=patches,
            count=self.patches,
            hint="/*+ SHUFFLE_HASH(later) */" if by_bucket else "",
            to_buckets=(
                f"/*+ REPARTITION({self.buckets}, replaced_key) */" if by_bucket else ""
            ),
        )


def resolve_schema_name(override: str | None, default: str) -> str:
    """Return a layer's schema name: the trimmed `override` with no prefix added, or `default` if it is blank."""
    schema = (override or "").strip() or default
    if not re.fullmatch(r"\w+", schema, re.ASCII):
        raise ValueError(f"not a valid schema name: {schema!r}")
    return schema


class Warehouse:
    """Reads and writes tables named `schema.table`, each stored under `root/schema/table`.

    Overwrites alternate between the subfolders `a` and `b`, so readers see the old version until the new one is
    committed and a failed job loses no data. The file system is the source of truth: a new session can discover the
    tables without a metastore. Only one job may write to a table at a time.

    Args:
        schemas: overrides for the schema names the jobs use. A value of None maps that schema to `default_schema`.
        publish: whether to register the tables in the session's catalog, for use from SQL.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Mapping[str, str | None] | None = None,
        default_schema: str = "default",
        publish: bool = True,
    ):
        self.spark = spark
        self.root = hadoop.qualify_path(spark, root)
        self._schemas = {
            logical: resolve_schema_name(override, default_schema)
            for logical, override in (schemas or {}).items()
        }
        self._publish = publish
        self._registered: set[str] = set()
        if self.catalog_name("staging.customers") == self.catalog_name(
            "transformed.customers"
        ):
            raise ValueError(
                "staging and transformed have tables of the same name and cannot share a schema"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch folder. It never publishes to a shared metastore."""
        is_private_catalog = (
            spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        )
        return cls(
            spark, new_scratch_path(spark, "warehouse"), publish=is_private_catalog
        )

    def catalog_name(self, table: str) -> str:
        schema, name = table.split(".")
        return f"{self._schemas.get(schema, schema)}.{name}"

    def folder(self, table: str) -> str:
        return f"{self.root}/{self.catalog_name(table).replace('.', '/')}"

    def tables(self) -> list[str]:
        """List the names of all stored tables."""
        logical_schemas = {schema: logical for logical, schema in self._schemas.items()}
        stored_tables = (
            file.split("/")[-5:-3]
            for file in hadoop.glob_paths(
                self.spark, self.root, f"*/*/{_INFO_FILES_GLOB}"
            )
        )
        return sorted(
            {
                f"{logical_schemas.get(schema, schema)}.{name}"
                for schema, name in stored_tables
            }
        )

    def exists(self, table: str) -> bool:
        return bool(hadoop.glob_paths(self.spark, self.folder(table), _INFO_FILES_GLOB))

    def info(self, table: str) -> TableInfo:
        info = self._find_info(table)
        if info is None:
            raise MissingTableError(
                f"{self.catalog_name(table)} is not stored under {self.root}"
            )
        return info

    def label(self, table: str) -> str | None:
        """Return the lineage label set by the table's writer, or None if it is unset or the table does not exist."""
        info = self._find_info(table)
        return info and info.label

    def read(self, table: str, by_bucket: bool = False) -> DataFrame:
        """Read the table's current snapshot. Read it again after any write to the table.

        With `by_bucket`, a keyed table can be joined on its key without a shuffle.
        """
        return self.read_prepared(table, self.info(table), by_bucket)

    def read_prepared(
        self, table: str, info: TableInfo, by_bucket: bool = False
    ) -> DataFrame:
        """Read the version that `info` describes, whether or not it has been committed."""
        if info.buckets and (by_bucket or info.patches):
            base_df = catalog.scan_files(
                self.spark, info.definition(self._location(table, info))
            )
        else:
            base_df = self._scan(info.columns, self._location(table, info))
        if not info.patches:
            return project_rename(base_df, info.columns) if info.needs_view else base_df
        return self._apply_patches(table, info, base_df)

    def read_filled(self, table: str, column: str) -> DataFrame:
        """Read, by bucket, the rows where `column` is not null. If a patch added the column, scan only the patches."""
        info = self.info(table)
        if (
            column
            in self._load_info(self._info_file(table, replace(info, patches=0))).columns
        ):
            df = self.read_prepared(table, info, by_bucket=True)
        else:
            df = self._apply_patches(
                table,
                info,
                self._scan(info.columns, self._location(table, info)).limit(0),
            )
        return df.where(f"{column} IS NOT NULL")

    def count_partitions(self, table: str, info: TableInfo) -> int:
        """Count the partitions written by `prepare` by listing their folders, without running a Spark job."""
        partition_glob = "/".join(f"{column}=*" for column in info.partition_by)
        return len(
            hadoop.glob_paths(self.spark, self._location(table, info), partition_glob)
        )

    def read_stream(self, table: str) -> DataFrame:
        """Read an append-only table as a stream."""
        info = self.info(table)
        return self.spark.readStream.schema(
            catalog.columns_to_ddl(info.columns)
        ).parquet(self._data_folder(table, info))

    def create(self, table: str, schema: StructType, *partition_by: str) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(table):
            self.commit(table, TableInfo(_column_types(schema), partition_by))

    def attach(self, table: str, path: str, schema: StructType) -> None:
        """Attach the Parquet data at `path` as an external table. The data is never copied or modified."""
        qualified_path = hadoop.qualify_path(self.spark, path)
        self.commit(
            table,
            TableInfo(
                _column_types(schema),
                attached_path=qualified_path,
                version=self._next_version(table),
            ),
        )

    def replace(
        self,
        table: str,
        df: DataFrame,
        layout: TableLayout = TableLayout(),
        label: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with `df`, which may derive from the table itself, and return the stored table."""
        info = self.prepare(table, df, layout, label)
        self.commit(table, info)
        return self.read_prepared(table, info)

    def replace_together(
        self,
        tables: Mapping[str, DataFrame],
        layouts: Mapping[str, TableLayout] | None = None,
        label: str | None = None,
    ) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently, committing them only after all writes have succeeded."""
        layouts = dict.fromkeys(tables, TableLayout()) | dict(layouts or {})
        writes = (
            partial(self.prepare, table, df, layouts[table], label)
            for table, df in tables.items()
        )
        prepared = dict(zip(tables, run_concurrently(self.spark, writes)))
        for table, info in prepared.items():
            self.commit(table, info)
        return {
            table: self.read_prepared(table, info) for table, info in prepared.items()
        }

    def prepare(
        self,
        table: str,
        df: DataFrame,
        layout: TableLayout = TableLayout(),
        label: str | None = None,
    ) -> TableInfo:
        """Stage the table's next version. Readers do not see it until the returned metadata is passed to `commit`."""
        if not layout.buckets:
            df, layout = repartition_for_layout(df, layout)
        info = TableInfo(
            _column_types(df.schema),
            version=self._next_version(table),
            label=label,
            **asdict(layout),
        )
        _write(df, info, self._data_folder(table, info))
        return info

    def prepare_sifted(
        self, table: str, df: DataFrame, error_column: str, label: str | None = None
    ) -> tuple[TableInfo, DataFrame]:
        """Stage the valid rows as `prepare` does, and also return the invalid rows, in a single pass over `df`.

        A row is valid if `error_column` is null. That column is left out of the staged table.
        """
        info = TableInfo(
            _column_types(df.drop(error_column).schema),
            version=self._next_version(table),
            label=label,
        )
        folder = self._data_folder(table, info)
        valid_path = f"{folder}/_sound=true"
        invalid_path = f"{folder}/_sound=false"
        _static_overwrite_writer(
            df.selectExpr("*", f"{error_column} IS NULL AS _sound"), folder
        ).partitionBy("_sound").save()
        hadoop.make_folders(self.spark, valid_path, invalid_path)
        return replace(info, subfolder=basename(valid_path)), self._scan(
            _column_types(df.schema), invalid_path
        )

    def commit(self, table: str, info: TableInfo) -> None:
        """Atomically make the version that `info` describes the table's current version."""
        hadoop.create_text(
            self.spark, self._info_file(table, info), json.dumps(asdict(info))
        )
        log.info("wrote %s", self.catalog_name(table))
        if self._publish:
            self.register(table, info)

    def append(self, table: str, df: DataFrame) -> None:
        """Append `df` to an unpartitioned table, creating the table if needed."""
        self.create(table, df.schema)
        with self._in_place(table, df) as folder:
            df.write.parquet(folder, mode="append")

    def replace_partitions(
        self, table: str, df: DataFrame, partition_column: str
    ) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite), creating the table if needed."""
        with self._in_place(table, df, partition_column) as folder:
            df.write.option("partitionOverwriteMode", "dynamic").parquet(
                folder, mode="overwrite", partitionBy=partition_column
            )

    def replace_partition(
        self, table: str, df: DataFrame, partition_column: str, value: int | date
    ) -> DataFrame:
        """Overwrite a single partition with `df`, even if `df` is empty, and return the stored rows."""
        data_df = df.drop(partition_column)
        with self._in_place(table, df, partition_column, value) as folder:
            data_df.write.parquet(
                f"{folder}/{partition_column}={value}", mode="overwrite"
            )
        return self._scan(
            _column_types(data_df.schema), f"{folder}/{partition_column}={value}"
        )

    def patch(
        self,
        table: str,
        key: str,
        keys_df: DataFrame,
        df: DataFrame,
        label: str | None = None,
    ) -> None:
        """Replace all rows whose key is in `keys_df` with `df`, writing only the delta; see `KeyedTable`."""
        current_info = self.info(table)
        columns = current_info.columns | _column_types(df.schema)
        info = replace(
            current_info,
            columns=columns,
            key=key,
            patches=current_info.patches + 1,
            label=label or current_info.label,
        )
        patch_df = union_by_name([df, keys_df.selectExpr(f"{key} AS replaced_key")])
        patch_df.write.parquet(
            f"{self._patch_folder(table, info)}/patch={info.patches}", mode="overwrite"
        )
        self.commit(table, info)

    def register(self, table: str, info: TableInfo | None = None) -> None:
        """Register the stored table in the session's catalog, behind a view if it needs one."""
        info = info or self.info(table)
        name = self.catalog_name(table)
        base_table = self._base_name(table, info)
        patches_table = f"{name}__patches"
        catalog.create_schema(
            self.spark, name.partition(".")[0], self.folder(table).rpartition("/")[0]
        )
        catalog.register_table(
            self.spark,
            base_table,
            info.definition(self._location(table, info)),
            bool(info.partition_by),
        )
        if info.patches:
            patches_definition = catalog.definition(
                info.patch_columns, self._patch_folder(table, info), ["patch"]
            )
            catalog.register_table(
                self.spark, patches_table, patches_definition, partitioned=True
            )
        if info.needs_view:
            catalog.register_view(
                self.spark,
                name,
                info.rows(
                    base_table, patches_table, self._patched_by_bucket(table, info)
                ),
            )
        self._registered.add(table)

    def register_all(self) -> None:
        """Register every stored table. A new session without a metastore must do this before querying them in SQL."""
        for table in self.tables():
            self.register(table)

    def _scan(self, columns: Mapping[str, str], path: str) -> DataFrame:
        return self.spark.read.schema(catalog.columns_to_ddl(columns)).parquet(path)

    def _apply_patches(
        self, table: str, info: TableInfo, base_df: DataFrame
    ) -> DataFrame:
        patches_df = self._scan(info.patch_columns, self._patch_folder(table, info))
        query = info.rows("{base}", "{patches}", self._patched_by_bucket(table, info))
        return self.spark.sql(query, base=base_df, patches=patches_df)

    def _patched_by_bucket(self, table: str, info: TableInfo) -> bool:
        """Return whether the table is bucketed and has too many patched keys to broadcast."""
        if not (info.buckets and info.patches):
            return False
        return not keys_fit_broadcast(
            self._scan(info.patch_columns, self._patch_folder(table, info))
        )

    def _base_name(self, table: str, info: TableInfo) -> str:
        return self.catalog_name(table) + ("__base" if info.needs_view else "")

    def _location(self, table: str, info: TableInfo) -> str:
        return (
            info.attached_path
            or f"{self._data_folder(table, info)}/{info.subfolder}".rstrip("/")
        )

    def _data_folder(self, table: str, info: TableInfo) -> str:
        return f"{self.folder(table)}/{'ab'[info.version % 2]}"

    def _patch_folder(self, table: str, info: TableInfo) -> str:
        return f"{self._data_folder(table, info)}/_patches/rows"

    def _info_file(self, table: str, info: TableInfo) -> str:
        return f"{self._data_folder(table, info)}/_info/{info.version:09}-{info.patches:06}.json"

    def _load_info(self, path: str) -> TableInfo:
        return TableInfo(**json.loads(hadoop.read_text(self.spark, path)))

    def _find_info(self, table: str) -> TableInfo | None:
        files = hadoop.glob_paths(self.spark, self.folder(table), _INFO_FILES_GLOB)
        return self._load_info(max(files, key=basename)) if files else None

    def _next_version(self, table: str) -> int:
        info = self._find_info(table)
        return info.version + 1 if info else 0

    @contextmanager
    def _in_place(
        self,
        table: str,
        df: DataFrame,
        partition_column: str | None = None,
        value: int | date | None = None,
    ) -> Iterator[str]:
        """Yield the table's current data folder for an in-place write of `df`. A new table is committed on exit.

        Pass `partition_column` for a partitioned table, and `value` when writing only that partition.
        """
        current_info = self._find_info(table)
        info = current_info or TableInfo(
            _column_types(df.schema), [partition_column] if partition_column else []
        )
        yield self._data_folder(table, info)
        if not current_info:
            self.commit(table, info)
        elif value is not None and table in self._registered:
            catalog.add_partition(
                self.spark, self._base_name(table, info), partition_column, value
            )
        elif self._publish:
            self.register(table, info)


def repartition_for_layout(
    df: DataFrame, layout: TableLayout
) -> tuple[DataFrame, TableLayout]:
    """Co-locate the rows of each partition and bucket in one task. Return them and the layout with its bucket count.

    Columns added afterwards are not shuffled. Adaptive query execution splits oversized tasks.
    """
    num_buckets = _bucket_count(df, layout)
    if layout.partition_by:
        bucket_expr = f"pmod(hash({layout.key}), {num_buckets})" if num_buckets else "0"
        file_key_expr = (
            f"hash({', '.join(layout.partition_by)}, {bucket_expr}) AS _file"
        )
        df = df.selectExpr("*", file_key_expr).hint("rebalance", "_file").drop("_file")
    elif num_buckets:
        df = df.hint("rebalance", num_buckets, layout.key)
    return df, replace(layout, buckets=num_buckets)


def _bucket_count(df: DataFrame, layout: TableLayout) -> int:
    """Choose the number of buckets. A merge runs one task per bucket, each holding its changed keys in memory."""
    if not layout.key:
        return 0
    shuffle_partitions = get_shuffle_partitions(df.sparkSession)
    if not layout.partition_by:
        return shuffle_partitions
    buckets_by_size = math.ceil((estimate_input_bytes(df) or 0) / _BUCKET_BYTES)
    return max(
        shuffle_partitions // _TASKS_PER_PARTITIONED_BUCKET,
        min(buckets_by_size, shuffle_partitions),
        1,
    )


def _write(df: DataFrame, info: TableInfo, folder: str) -> None:
    writer = _static_overwrite_writer(df, folder).partitionBy(*info.partition_by)
    if info.buckets:
        if not df.sparkSession.conf.get("spark.sql.parquet.compression.codec", None):
            writer = writer.options(**_KEYED_COMPRESSION)
        with catalog.passing_name(df.sparkSession) as temp_table:
            writer.bucketBy(info.buckets, info.key).saveAsTable(temp_table)
    else:
        writer.save()


def _static_overwrite_writer(df: DataFrame, folder: str) -> DataFrameWriter:
    """Return a writer that overwrites all partitions in `folder`, regardless of the session's overwrite mode."""
    return (
        df.write.format("parquet")
        .mode("overwrite")
        .options(path=folder, partitionOverwriteMode="static")
    )


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
