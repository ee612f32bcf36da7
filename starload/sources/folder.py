"""Folder-backed Parquet tables with atomic writes.

Each write goes to its own numbered subfolder and is committed once Spark creates the ``_SUCCESS`` marker.
A table consists of its latest ``full`` commit and all later commits, excluding any files replaced by a
``patch`` commit among them. A plain Parquet snapshot next to the folder acts as the initial full commit::

    sales_fact.parquet
    sales_fact/00000001-more/
    sales_fact/00000002-patch/

Files are immutable, so a job can replace a table while reading it, and a crash causes no data loss. Each commit
records the table's row count and maximum id, and its files' date bounds, so loads can get them without a scan.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starload.schema import TableSpec
from starload.sources import filesystem
from starload.sources.table import Table, PruningFilter

_FILE_NAME = "_file_name"
_LABEL = re.compile(r"[A-Za-z0-9_.-]+")
_COMMIT_NAME = re.compile(
    rf"(?P<number>\d{{8}})-(?P<kind>full|more|patch)(?:-(?P<label>{_LABEL.pattern}))?"
)
_SUMMARY = "_summary.json"
_REPLACED = "_replaced.json"
# Commits with at most this many files use the commit-level bounds for every file, avoiding an extra scan.
_FILE_COUNT_THRESHOLD = 16


class _Commit(NamedTuple):
    path: str
    number: int
    kind: str
    label: str | None


class FolderTable(Table):
    """A Parquet table defined by ``spec`` and stored under ``root``.

    A write can have a label, such as its batch name. The write is skipped if that label has already been
    committed, which makes batch retries idempotent.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec) -> None:
        super().__init__(spark, spec)
        self.path = f"{root.rstrip('/')}/{spec.name}"
        self._own_folders: set[str] = set()

    def create(self) -> FolderTable:
        filesystem.make_folder(self.spark, self.path)
        return self

    def read(self) -> DataFrame:
        """Read the current version of the table. Later writes do not affect the returned DataFrame."""
        return self._read(self._current_paths())

    def read_touched(self, pruning: PruningFilter) -> DataFrame:
        """Read the rows matching the pruning filter, skipping files whose bounds do not overlap it."""
        return self._read(self._current_paths(pruning)).where(pruning.condition)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        self._write(df, "more", label)

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Replace the table's contents with ``df``. If the write fails, the existing data is preserved."""
        self._write(df, "full", label)

    def files_with(
        self,
        filter_fn: Callable[[DataFrame], DataFrame],
        pruning: PruningFilter | None = None,
    ) -> list[str]:
        """Return the names of the files containing any row selected by ``filter_fn``."""
        paths = self._current_paths(pruning)
        if not paths:
            return []
        df = self._read(paths).withColumn(_FILE_NAME, F.col("_metadata.file_name"))
        matched_df = filter_fn(df if pruning is None else df.where(pruning.condition))
        return [
            unquote(name)
            for (name,) in matched_df.select(_FILE_NAME).distinct().collect()
        ]

    def replace_files(
        self, file_names: Collection[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the given files by applying ``transform`` to their rows. Other files are unchanged."""
        files = self._files_in(self._current_paths())
        df = transform(self._read([files[name] for name in file_names]))
        self._write(
            df,
            "full" if len(file_names) == len(files) else "patch",
            None,
            sorted(file_names),
        )

    def truncate(self) -> None:
        if self.current_folders():
            self.replace(self._no_rows())

    def is_empty(self) -> bool:
        return self.row_count() == 0

    def row_count(self) -> int:
        return self._totals()["row_count"]

    def greatest_id(self) -> int:
        return self._totals()["greatest_id"]

    def has_write(self, label: str) -> bool:
        """Return whether a write with this label was committed, even if it has since been superseded."""
        return any(
            commit.label == label and self._finished(commit)
            for commit in self._writes()
        )

    def current_folders(self) -> list[str]:
        """Return the folders of the active commits, newest first."""
        return [commit.path for commit in self._current_writes()]

    def file_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each active data file, keyed by file name."""
        files = self._files_in(self._current_paths())
        return {
            name: filesystem.get_file_size(self.spark, path)
            for name, path in files.items()
        }

    def obsolete_paths(self) -> list[str]:
        """Return the paths eligible for cleanup: folders of superseded or failed writes, and replaced files.

        The initial snapshot is excluded because its writer is responsible for it.
        """
        active_commits = [commit for commit in self._current_writes() if commit.number]
        folders = [
            commit.path
            for commit in self._writes()
            if commit.number and commit not in active_commits
        ]
        replaced_files = self._replaced_names(active_commits)
        files = (
            self._files_in([commit.path for commit in active_commits])
            if replaced_files
            else {}
        )
        return folders + [
            path for name, path in files.items() if name in replaced_files
        ]

    def remove_own_obsolete_folders(self) -> None:
        """Delete superseded folders written by this instance. Other folders may still have readers."""
        for folder in self._own_folders - set(self.current_folders()):
            fs, path = filesystem.resolve_path(self.spark, folder)
            fs.delete(path, True)

    def _writes(self) -> list[_Commit]:
        snapshot = f"{self.path}.parquet"
        commits = (
            [_Commit(snapshot, 0, "full", None)]
            if filesystem.exists(self.spark, snapshot)
            else []
        )
        if commits and not filesystem.exists(self.spark, self.path):
            return commits
        matches = filter(
            None,
            map(_COMMIT_NAME.fullmatch, filesystem.list_names(self.spark, self.path)),
        )
        return commits + [
            _Commit(f"{self.path}/{m[0]}", int(m["number"]), m["kind"], m["label"])
            for m in matches
        ]

    def _finished(self, commit: _Commit) -> bool:
        return commit.number == 0 or filesystem.exists(
            self.spark, f"{commit.path}/_SUCCESS"
        )

    def _current_writes(self) -> list[_Commit]:
        commits = []
        for commit in filter(self._finished, reversed(self._writes())):
            commits.append(commit)
            if commit.kind == "full":
                break
        return commits

    def _replaced_names(self, commits: Sequence[_Commit]) -> set[str]:
        patches = (commit.path for commit in commits if commit.kind == "patch")
        return {
            name
            for folder in patches
            for name in filesystem.read_json(self.spark, f"{folder}/{_REPLACED}")
        }

    def _current_paths(self, pruning: PruningFilter | None = None) -> list[str]:
        """Return the active commit folders, or their remaining files if any were replaced or pruned."""
        commits = self._current_writes()
        folders = [commit.path for commit in commits]
        skipped = self._replaced_names(commits)
        for commit in commits if pruning else []:
            bounds = self._summary(commit).get("bounds", {})
            skipped.update(
                name
                for name, file_bounds in bounds.items()
                if not pruning.overlaps(*file_bounds)
            )
        return (
            [
                path
                for name, path in self._files_in(folders).items()
                if name not in skipped
            ]
            if skipped
            else folders
        )

    def _files_in(self, paths: list[str]) -> dict[str, str]:
        files = [unquote(uri) for uri in self._read(paths).inputFiles()]
        paths_by_name = {path.rpartition("/")[2]: path for path in files}
        if len(paths_by_name) < len(files):
            raise ValueError(f"The files of {self.spec.name} must have different names")
        return paths_by_name

    def _read(self, paths: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(self.spec.ddl).parquet(*paths)
            if paths
            else self._no_rows()
        )

    def _no_rows(self) -> DataFrame:
        null_columns = ", ".join(
            f"CAST(NULL AS {column.data_type}) `{column.name}`"
            for column in self.spec.columns
        )
        return self.spark.sql(f"SELECT {null_columns} LIMIT 0")

    def _summary(self, commit: _Commit) -> dict:
        """Return a commit's statistics, or ``{}`` for a snapshot or a write interrupted before saving them."""
        path = f"{commit.path}/{_SUMMARY}"
        return (
            filesystem.read_json(self.spark, path)
            if commit.number and filesystem.exists(self.spark, path)
            else {}
        )

    def _totals(self) -> dict:
        commits = self._current_writes()
        if not commits:
            return {"row_count": 0, "greatest_id": 0}
        return (
            self._summary(commits[0])
            or self.read().selectExpr(*self._total_measures()).first().asDict()
        )

    def _total_measures(self) -> list[str]:
        return [
            "count(*) AS row_count",
            f"coalesce(max({self.spec.id_column or 0}), 0) AS greatest_id",
        ]

    def _bound_measures(self) -> list[str]:
        col = self.spec.cluster_by
        return (
            [
                f"min({col}) AS low",
                f"max({col}) AS high",
                f"count(*) > count({col}) AS has_null",
            ]
            if col
            else []
        )

    def _write(
        self,
        df: DataFrame,
        kind: str,
        label: str | None,
        replaced_files: Sequence[str] = (),
    ) -> None:
        if label is not None and not _LABEL.fullmatch(label):
            raise ValueError(
                f"A label may hold only letters, digits, '_', '.' and '-', not {label!r}"
            )
        if label and self.has_write(label):
            return
        commit_number = max((commit.number for commit in self._writes()), default=0) + 1
        folder = f"{self.path}/{commit_number:08d}-{kind}" + (
            f"-{label}" if label else ""
        )
        base_stats = {"row_count": 0} if kind == "full" else self._totals()
        if kind == "patch":
            files = self._files_in(self._current_paths())
            base_stats["row_count"] -= self._read(
                [files[name] for name in replaced_files]
            ).count()
            filesystem.write_json(self.spark, f"{folder}/{_REPLACED}", replaced_files)

        typed_df = df.selectExpr(
            *(
                f"CAST(`{c.name}` AS {c.data_type}) `{c.name}`"
                for c in self.spec.columns
            )
        )
        observation = Observation()
        writer = typed_df.observe(
            observation, *map(F.expr, self._total_measures() + self._bound_measures())
        ).write
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(folder, mode="append" if kind == "patch" else "error")
        self._own_folders.add(folder)
        self._summarize(folder, base_stats, observation.get)

    def _summarize(self, folder: str, base_stats: dict, new_stats: dict) -> None:
        nonempty_stats = [
            stats for stats in (base_stats, new_stats) if stats["row_count"]
        ]
        summary = {
            "row_count": sum(stats["row_count"] for stats in nonempty_stats),
            "greatest_id": max(
                (stats["greatest_id"] for stats in nonempty_stats), default=0
            ),
        }
        if self.spec.cluster_by:
            files = [
                name
                for name in filesystem.list_names(self.spark, folder)
                if name.startswith("part-")
            ]
            summary["bounds"] = dict.fromkeys(
                files, (new_stats["low"], new_stats["high"], new_stats["has_null"])
            )
            if len(files) > _FILE_COUNT_THRESHOLD:
                by_file = (
                    self._read([folder])
                    .groupBy("_metadata.file_name")
                    .agg(*map(F.expr, self._bound_measures()))
                )
                summary["bounds"] |= {
                    name: bounds for name, *bounds in by_file.collect()
                }
        filesystem.write_json(self.spark, f"{folder}/{_SUMMARY}", summary)


def require_folder_table(table: Table) -> FolderTable:
    """Return ``table`` if it is a ``FolderTable``, which supports safe row updates; otherwise raise ``ValueError``."""
    if not isinstance(table, FolderTable):
        raise ValueError(
            f"The rows of {table.spec.name} can only be changed if it is kept in a folder"
        )
    return table
