"""A directory of named output tables on any file system that Spark can write to."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyweir.concurrency import run_together
from tallyweir.errors import SchemaError
from tallyweir.operators.skew import skew_join, collect_at_most, with_bloom_filter_flag
from tallyweir.sources import files
from tallyweir.sources.scratch import materialize, new_scratch_path
from tallyweir.sources.slots import Slots

MAX_PARTITIONS = 100_000
LARGE_UPSERT_ROWS = 50_000
_SAVE_MODES = ("append", "fail", "replace")
_LAYOUT_FILE = "_table.json"
_UPSERT_FILE = "_upsert.json"


def validate_name(name: str) -> str:
    """Validate a table or model name to prevent path traversal, and return it."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"a name is a letter followed by letters, digits or underscores, not {name!r}"
        )
    return name


def get_partition_values(rows: DataFrame, partition: str) -> list:
    """Return the distinct values of the partition column in ``rows``, for use in partition pruning."""
    return [
        row[0]
        for row in collect_at_most(
            rows.select(partition).distinct(), MAX_PARTITIONS, "partitions"
        )
    ]


class Warehouse:
    """A store of tables, each a directory of Parquet (or JSON) files that any Spark job can read at ``path``.

    A metadata file next to the data holds the schema, which allows an empty partitioned table to be read.
    It is written last, so it also serves as the commit marker. Overwrites go to the standby slot of the
    table's two slots, so the old data stays readable until the new data is committed.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        """Use the directory ``root``, or a new scratch directory that lives as long as the application."""
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "warehouse")).rstrip("/")

    def folder(self, name: str) -> str:
        """Return the base directory for everything stored under ``name``."""
        return f"{self.root}/{validate_name(name)}"

    def path(self, name: str) -> str:
        """Return the directory that holds a table's current data files."""
        return self._slots(name).in_use

    def exists(self, name: str) -> bool:
        """Return whether the table has been committed."""
        return bool(self._slots(name).marker)

    def tables(self) -> list[str]:
        """Return the sorted names of all tables."""
        subdirs = files.list_subdirs(self.spark, self.root)
        return [
            name
            for name in subdirs
            if Slots.of(self.spark, f"{self.root}/{name}", _LAYOUT_FILE).marker
        ]

    def read(self, name: str) -> DataFrame:
        """Read a table with the types and column order it was written with."""
        path, metadata, _ = self._slots(name)
        if not metadata:
            raise FileNotFoundError(f"no table {name!r} in {self.root}")
        return self._scan(path, metadata)

    def write(
        self,
        name: str,
        rows: DataFrame,
        if_exists: str = "replace",
        partition: str | None = None,
        file_format: str = "parquet",
        check: Callable[[DataFrame], object] | None = None,
        rebalance: bool = True,
    ) -> DataFrame:
        """Write ``rows`` and return the stored table. ``if_exists`` is replace, append or fail.

        ``check`` validates a newly written table before it is committed; if it raises, the old version stays active.
        Without ``rebalance`` there is no shuffle, and each task writes a file to every partition it has rows for.
        """
        if if_exists not in _SAVE_MODES:
            raise ValueError(
                f"if_exists must be one of {list(_SAVE_MODES)}, not {if_exists!r}"
            )
        slots = self._slots(name)
        if slots.marker and if_exists == "fail":
            raise FileExistsError(f"table {name!r} already exists in {self.root}")
        if slots.marker and if_exists == "append":
            _build_writer(rows, slots.marker, rebalance).mode("append").save(
                slots.in_use
            )
            return self._scan(slots.in_use, slots.marker)
        metadata = {
            "schema": rows.schema.jsonValue(),
            "partition": partition,
            "format": file_format,
        }
        _build_writer(rows, metadata, rebalance).mode("overwrite").save(
            slots.spare, partitionOverwriteMode="static"
        )
        written_df = self._scan(slots.spare, metadata)
        if check:
            check(written_df)
        slots.switch(self.spark, _LAYOUT_FILE, metadata)
        return written_df

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several independent tables concurrently."""
        return run_together(
            {name: partial(self.write, name, df) for name, df in tables.items()}
        )

    def replace_partitions(self, name: str, rows: DataFrame, partition: str) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite). Idempotent.

        There is no shuffle, so each task writes a file to every partition it has rows for.
        """
        path, metadata, _ = self._slots(name)
        if metadata:
            _build_writer(rows, metadata, rebalance=False).mode("overwrite").save(
                path, partitionOverwriteMode="dynamic"
            )
        else:
            self.write(name, rows, partition=partition, rebalance=False)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        partition: str,
        replaced: DataFrame | None = None,
    ) -> None:
        """Delete the stored rows whose ``keys`` appear in ``replaced`` (default: ``rows``), then insert ``rows``.

        The keys must determine the partition; only affected partitions are rewritten. Their new
        data is staged first, so an interrupted upsert is completed by the next writer.
        If they hold most of a large table, the whole table is rewritten once instead, which is cheaper.
        """
        if not self.exists(name):
            self.write(name, rows, partition=partition)
            return
        target_df = self.read_for_update(name)
        changes_df = materialize(rows, f"{name}-changes") if replaced is None else rows
        deletes_df = changes_df if replaced is None else replaced
        affected_partitions = get_partition_values(deletes_df, partition)
        if not affected_partitions:
            return
        is_affected = F.col(partition).isin(affected_partitions)
        affected_df = target_df.filter(is_affected)
        unaffected_df = target_df.filter(~is_affected.eqNullSafe(True))
        affected_count = affected_df.count()
        merge_fn = (
            _merge_with_minimal_shuffle
            if affected_count >= LARGE_UPSERT_ROWS
            else _merge_changes
        )
        merged_df = merge_fn(
            affected_df, deletes_df.select(*keys), changes_df, partition
        )
        if (
            affected_count >= LARGE_UPSERT_ROWS
            and affected_count > unaffected_df.count()
        ):
            self.write(
                name,
                unaffected_df.unionByName(merged_df),
                partition=partition,
                rebalance=False,
            )
            return
        staged_df = self._staging.write(
            name, merged_df, partition=partition, rebalance=False
        )
        if replaced is not None and len(
            get_partition_values(staged_df, partition)
        ) < len(affected_partitions):
            # Dynamic partition overwrite cannot empty a partition, so rewrite the whole table.
            self.write(
                name,
                unaffected_df.unionByName(staged_df),
                partition=partition,
                rebalance=False,
            )
            return
        self._set_pending(name, True)
        self._finish_upsert(name)

    def read_for_update(self, name: str) -> DataFrame:
        """Read a table that is about to be upserted, after completing any interrupted upsert."""
        self._finish_upsert(name)
        return self.read(name)

    def read_document(self, name: str) -> dict:
        """Read a small JSON document such as the run status, or return an empty dict if it does not exist."""
        return files.read_json(self.spark, f"{self.folder(name)}.json")

    def update_document(self, name: str, updates: dict) -> None:
        """Merge ``updates`` into a document's top-level keys, preserving the others."""
        files.write_json(
            self.spark,
            f"{self.folder(name)}.json",
            {**self.read_document(name), **updates},
        )

    @property
    def _staging(self) -> Warehouse:
        return Warehouse(self.spark, f"{self.root}/_staging")

    def _slots(self, name: str) -> Slots:
        return Slots.of(self.spark, self.folder(name), _LAYOUT_FILE)

    def _scan(self, path: str, metadata: dict) -> DataFrame:
        schema = StructType.fromJson(metadata["schema"])
        return self.spark.read.load(path, metadata["format"], schema).select(
            *schema.names
        )

    def _set_pending(self, name: str, pending: bool) -> None:
        files.write_json(
            self.spark, f"{self.path(name)}/{_UPSERT_FILE}", {"pending": pending}
        )

    def _finish_upsert(self, name: str) -> None:
        if files.read_json(self.spark, f"{self.path(name)}/{_UPSERT_FILE}").get(
            "pending"
        ):
            self.replace_partitions(
                name, self._staging.read(name), self._slots(name).marker["partition"]
            )
            self._set_pending(name, False)


def _rebalance(rows: DataFrame, partition: str) -> DataFrame:
    """Rebalance by the partition column to avoid small files while still splitting large partitions across tasks."""
    return rows.hint("rebalance", F.col(partition))


def _merge_changes(
    stored: DataFrame, gone: DataFrame, changes: DataFrame, partition: str
) -> DataFrame:
    """Remove the keys in ``gone`` from ``stored``, append ``changes``, and rebalance by partition."""
    return _rebalance(
        skew_join(stored, gone.distinct(), gone.columns, "left_anti").unionByName(
            changes
        ),
        partition,
    )


def _merge_with_minimal_shuffle(
    stored: DataFrame, gone: DataFrame, changes: DataFrame, partition: str
) -> DataFrame:
    """Merge like ``_merge_changes``, using a Bloom filter so that rows definitely not in ``gone`` skip the shuffle."""
    flagged_df = with_bloom_filter_flag(stored, gone, gone.columns, "_doubtful")
    unchanged_df, candidate_df = (
        flagged_df.filter(F.col("_doubtful") == flag).drop("_doubtful")
        for flag in (False, True)
    )
    return unchanged_df.unionByName(
        _merge_changes(candidate_df, gone, changes, partition)
    )


def _build_writer(rows: DataFrame, metadata: dict, rebalance: bool) -> DataFrameWriter:
    """Build a writer for ``rows`` that matches the table's column order, types, format and partitioning."""
    schema = StructType.fromJson(metadata["schema"])
    if set(rows.columns) != set(schema.names):
        raise SchemaError(
            f"the table has the columns {schema.names}, the new rows have {rows.columns}"
        )
    rows = rows.to(schema.toNullable())
    partition = metadata["partition"]
    writer = (
        _rebalance(rows, partition) if partition and rebalance else rows
    ).write.format(metadata["format"])
    if metadata["format"] == "parquet":
        writer = writer.option("compression", "zstd")
    return writer.partitionBy(partition) if partition else writer
