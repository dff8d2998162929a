"""Atomic upserts on plain Parquet."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazeline.operators.frames import observe_metrics, create_local_df
from hazeline.operators.joins import broadcast_if_small
from hazeline.storage import join_path, read_json, write_json

# Takes the existing rows of the affected partitions and the incoming changes; returns those partitions' new rows.
CombineFn = Callable[[DataFrame, DataFrame], DataFrame]


class UpsertTable:
    """A table with a modest number of partitions, such as months, where a merge rewrites only the affected ones.

    Each partition (``section``) is double-buffered in two slots. A merge writes to the inactive slots, then commits
    a small manifest with the active slots and the input progress. A failure before the commit is invisible to
    readers, and a retry starts from the same rows, so nothing is double-counted. The manifest itself alternates
    between two files for the same reason. Only one writer may run at a time, and a DataFrame returned by
    :meth:`read` stays valid until the second subsequent merge.

    ``layout`` identifies the partitioning scheme of ``section``. A table created with a different layout is
    rejected, since a merge would not find the rows it needs to update.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str | StructType,
        section: Column,
        layout: str | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._section = section.cast("string")
        self._layout = layout
        self._record = _read_latest_manifest(spark, folder)
        if self._record["live"] and self._record.get("layout") != layout:
            raise FileExistsError(
                f"{folder} is split into other sections; start over in a new output folder"
            )

    @property
    def progress(self) -> Any:
        """The input progress recorded by the last commit, or None for a new table."""
        return self._record["progress"]

    def read(self) -> DataFrame:
        """Read the table as of the last commit."""
        return self._read(self._record["live"])

    def read_sections_of(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that ``rows`` map to."""
        return self._read(self._sections_of(rows))

    def merge(
        self, changes_df: DataFrame, combine_fn: CombineFn, progress: Any
    ) -> None:
        """Rewrite the partitions affected by ``changes_df`` with ``combine_fn(existing_df, changes_df)``.

        ``changes_df`` is scanned more than once, so it should be a persisted or checkpointed table.
        """
        affected_sections = self._sections_of(changes_df)
        self._commit(
            combine_fn(self._read(affected_sections), changes_df),
            affected_sections,
            progress,
        )

    def revise(
        self,
        sections: Sequence[str],
        transform_fn: Callable[[DataFrame], DataFrame],
        progress: Any,
    ) -> None:
        """Rewrite the named sections as ``change(their stored rows)``, which must have no rows of other sections.

        Some may be left empty. The write itself notes which, so the new rows are computed only once.
        """
        self._commit(transform_fn(self._read(sections)), sections, progress)

    def replace_sections(self, rows: DataFrame, progress: Any) -> None:
        """Overwrite the partitions that ``rows`` map to with those rows."""
        self._commit(rows, self._sections_of(rows), progress)

    def _sections_of(self, rows: DataFrame) -> list[str]:
        return [
            section for (section,) in rows.select(self._section).distinct().collect()
        ]

    def _read(self, sections: Iterable[str]) -> DataFrame:
        paths = _get_active_paths(self._folder, self._record, sections)
        if not paths:
            return create_local_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _commit(self, rows: DataFrame, sections: Sequence[str], progress: Any) -> None:
        new_slots = {
            section: 1 - self._record["live"].get(section, 1) for section in sections
        }
        if new_slots:
            targets = [
                (section, _escape_partition_value(section), slot)
                for section, slot in new_slots.items()
            ]
            targets_df = F.broadcast(
                create_local_df(
                    self._spark, targets, "_section string, section string, slot int"
                )
            )
            output_df = (
                rows.withColumn("_section", self._section)
                .join(targets_df, "_section")
                .drop("_section")
            )
            output_df, observation = observe_metrics(
                output_df.hint("rebalance", "section"), folders=F.collect_set("section")
            )
            writer = output_df.write.option("partitionOverwriteMode", "dynamic")
            writer.mode("overwrite").partitionBy("section", "slot").parquet(
                self._folder
            )
            written = set(observation.get["folders"])
            new_slots = {
                section: slot
                for section, slot in new_slots.items()
                if _escape_partition_value(section) in written
            }
        active = {
            section: slot
            for section, slot in self._record["live"].items()
            if section not in sections
        } | new_slots
        manifest = {
            "version": self._record["version"] + 1,
            "live": active,
            "progress": progress,
            "layout": self._layout,
        }
        write_json(
            self._spark, _record_path(self._folder, manifest["version"]), manifest
        )
        self._record = manifest


def read_upsert_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read an existing :class:`UpsertTable`. Reading its folder directly would include inactive slots."""
    manifest = _read_latest_manifest(spark, folder)
    if not manifest["live"]:
        raise FileNotFoundError(f"no rows have been merged into {folder}")
    return spark.read.parquet(*_get_active_paths(folder, manifest, manifest["live"]))


def _record_path(folder: str, version: int) -> str:
    return join_path(folder, f"_record_{version % 2}.json")


def _read_latest_manifest(spark: SparkSession, folder: str) -> dict:
    manifests = filter(
        None, [read_json(spark, _record_path(folder, version)) for version in (0, 1)]
    )
    return max(
        manifests,
        key=lambda m: m["version"],
        default={"version": 0, "live": {}, "progress": None},
    )


def _get_active_paths(
    folder: str, manifest: dict, sections: Iterable[str]
) -> list[str]:
    active = manifest["live"]
    return [
        join_path(folder, f"section={_escape_partition_value(s)}", f"slot={active[s]}")
        for s in sections
        if s in active
    ]


def _escape_partition_value(section: str) -> str:
    """Escape characters in a partition value that could have special meaning in a path or glob."""
    return re.sub("[^A-Za-z0-9-]", lambda match: f"_{ord(match[0]):x}_", section) or "_"


def by_month(date_col: str) -> Column:
    """Return the calendar month of a date, e.g. ``2024-03``."""
    return F.substring_index(F.col(date_col).cast("string"), "-", 2)


def week_partition(date_col: str) -> Column:
    """Return the Monday of a date's week, e.g. ``2024-03-04``."""
    return F.trunc(date_col, "week").cast("string")


def upsert_by_key(keys: list[str]) -> CombineFn:
    """Return a combine function for :meth:`UpsertTable.merge` that upserts rows by ``keys``."""

    def upsert(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return existing_df.join(
            broadcast_if_small(changes_df.select(*keys)), keys, "left_anti"
        ).unionByName(changes_df)

    return upsert
