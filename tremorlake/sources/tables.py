"""Versioned tables with atomic commits.

Each commit is a plain ORC write to a new numbered directory and becomes visible once its
`_SUCCESS` marker exists. An interrupted commit is therefore invisible and can be retried, and a
commit whose version already exists is skipped. Only one writer may commit at a time. As a
best-effort check, not a lock, a commit fails if another writer took its version during the write.

Files are immutable, so a DataFrame from `read` is a snapshot. Superseded directories are kept for
the writer's `retention`, so a snapshot stays readable for that long across any number of writes.
After that, the process that wrote them deletes them, and `expired` lists any others. A stream can
leave hundreds of directories, so their names are used to narrow down which markers to check.
"""

import re
import uuid
from collections.abc import Collection, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, row_number

from tremorlake.sources.folders import (
    SUCCESS_MARKER,
    resolve_hadoop_path,
    write_success_marker,
    matching,
    size_in_bytes,
    writer_without_success_marker,
)

RETENTION = timedelta(hours=1)
MAX_DELTAS = 16

_BASE, _DELTA, _ADDED = "base", "delta", "added"
_COMMIT_PATH_PATTERN = re.compile(
    rf"/(\w+)/step=(\d+)-(\d+)-(\w+)(?:/{SUCCESS_MARKER})?$"
)
_COMPACTION_SIZE_RATIO = 4


class Commit(NamedTuple):
    """A directory covering versions `start` to `version`, or the `start`-th base of `version`."""

    version: int
    start: int
    kind: str
    attempt: str

    @property
    def name(self) -> str:
        return f"{self.kind}/step={self.version}-{self.start}-{self.attempt}"

    def replaces(self, other: "Commit") -> bool:
        """Return whether this commit, once complete, supersedes `other`."""
        if other.kind == _BASE:
            return self.kind == _BASE and other[:2] < self[:2]
        has_wider_range = self.start <= other.start and self[:2] != other[:2]
        return other.version <= self.version and (self.kind == _BASE or has_wider_range)


# Directories that this process wrote and is therefore allowed to delete.
_owned_folders: set[str] = set()


def _get_active_commits(commits: Collection[Commit]) -> list[Commit]:
    """Return the latest base, if any, and the later deltas not superseded by compaction."""
    base = sorted(commit for commit in commits if commit.kind == _BASE)[-1:]
    deltas = []
    for commit in sorted(commits, key=lambda commit: (-commit.version, commit.start)):
        is_compacted = deltas and commit.version >= deltas[0].start
        if not is_compacted and (not base or commit.version > base[0].version):
            deltas.insert(0, commit)
    return base + deltas


class AppendTable:
    """A table where each commit appends rows, in files sorted by `order`.

    When there are more than `max_deltas` deltas, the newest are compacted. A delta much larger
    than all later ones combined is left as is, so small commits do not rewrite a large table.
    """

    _merges_into_base = False

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        order: Sequence[str] = (),
        max_deltas: int = MAX_DELTAS,
        retention: timedelta = RETENTION,
    ):
        self.spark, self.path = spark, path
        self._order = order
        self._max_deltas = max_deltas
        self._retention = retention

    def version(self) -> int | None:
        """Return the latest committed version, or None if there are no commits."""
        return max((commit.version for commit in self._finished()), default=None)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version() is not None

    def commit(self, df: DataFrame, version: int | None = None) -> None:
        """Commit `df` as a delta at `version`, which defaults to the next version."""
        self._step(df, version, _DELTA)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table contents with `df`."""
        self._step(df, version, _BASE)

    def rewrite(self, df: DataFrame, version: int) -> None:
        """Replace the table contents as of the committed `version` with `df`, keeping later commits.

        No new version is created. An append table may commit and compact concurrently: each row
        stores its version in the `step` column, so neither writer undoes the other's changes.
        """
        self._finish(self._write(df.withColumn("step", lit(version)), version, _BASE))
        self._expire()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding version `before` if still retained."""
        return self._combine(self._visible(before)).drop("step")

    def snapshot(self) -> tuple[DataFrame, int]:
        """Return the current snapshot and its version."""
        active_commits = self._visible()
        return self._combine(active_commits).drop("step"), active_commits[-1].version

    def changes(self, version: int) -> DataFrame:
        """Return the rows committed at `version`, which must still be retained."""
        commits = self._find(
            f"{{{_DELTA},{_ADDED}}}/step={version}-{version}-*/{SUCCESS_MARKER}"
        )
        return self._scan(commits[:1]).drop("step")

    def expired(self) -> list[str]:
        """List directories superseded for longer than the retention period and safe to delete."""
        all_commits = self._listed()
        superseding = [c for c in all_commits if c.kind == _BASE or c.start < c.version]
        past_retention = _get_active_commits(self._marked(superseding, self._retention))
        return [
            self._folder(c)
            for c in sorted(all_commits)
            if any(newer.replaces(c) for newer in past_retention)
        ]

    def _combine(self, commits: list[Commit]) -> DataFrame:
        first, *deltas = commits
        if first.kind != _BASE or not deltas:
            return self._scan(commits)
        return self._scan([first]).unionByName(
            self._scan(deltas).filter(f"step > {first.version}")
        )

    def _folder(self, commit: Commit) -> str:
        return f"{self.path}/{commit.name}"

    def _scan(self, commits: list[Commit]) -> DataFrame:
        return self.spark.read.orc([self._folder(commit) for commit in commits])

    def _find(self, pattern: str, min_age: timedelta | None = None) -> list[Commit]:
        paths = matching(self.spark, f"{self.path}/{pattern}", min_age)
        groups = (
            match.groups() for match in map(_COMMIT_PATH_PATTERN.search, paths) if match
        )
        return [
            Commit(int(end), int(start), kind, attempt)
            for kind, end, start, attempt in groups
        ]

    def _listed(self) -> list[Commit]:
        """List all commits, including incomplete ones."""
        return self._find(f"{{{_BASE},{_DELTA},{_ADDED}}}/step=*")

    def _marked(
        self, commits: list[Commit], min_age: timedelta | None = None
    ) -> list[Commit]:
        names = ",".join(commit.name for commit in commits)
        return self._find(f"{{{names}}}/{SUCCESS_MARKER}", min_age) if commits else []

    def _finished(self, before: int | None = None) -> list[Commit]:
        """Return the active commits. If one has no marker, use those it would have superseded."""
        candidates = {c for c in self._listed() if before is None or c.version < before}
        while incomplete := set(
            active_commits := _get_active_commits(candidates)
        ) - set(self._marked(active_commits)):
            candidates -= incomplete
        return active_commits

    def _visible(self, before: int | None = None) -> list[Commit]:
        if not (commits := self._finished(before)):
            raise FileNotFoundError(f"no finished write in {self.path}")
        return commits

    def _step(self, df: DataFrame, version: int | None, kind: str) -> None:
        active_commits = self._finished()
        next_version = active_commits[-1].version + 1 if active_commits else 0
        version = next_version if version is None else version
        if version < next_version:
            return
        if kind != _BASE and {commit.kind for commit in active_commits} - {_BASE, kind}:
            raise ValueError(
                f"{self.path} cannot take both new rows and additions to its counters"
            )
        self._expire()
        new_commit = self._write(
            df.withColumn("step", lit(version)), version, kind, version
        )
        if self.version() not in (None, next_version - 1):
            self._remove_own(self._folder(new_commit))
            raise RuntimeError(
                f"another writer has committed to {self.path}; run the step again"
            )
        self._finish(new_commit)
        deltas = [
            commit for commit in (*active_commits, new_commit) if commit.kind != _BASE
        ]
        if kind != _BASE and len(deltas) > self._max_deltas:
            self._merge(
                [*active_commits, new_commit] if self._merges_into_base else deltas
            )

    def _merge(self, commits: list[Commit]) -> None:
        sizes = [size_in_bytes(self.spark, self._folder(commit)) for commit in commits]
        eligible_indices = (
            i
            for i, size in enumerate(sizes)
            if size <= _COMPACTION_SIZE_RATIO * sum(sizes[i + 1 :])
        )
        to_compact = commits[next(eligible_indices, -2) :]
        df = self._combine(to_compact).hint("rebalance")
        self._finish(
            self._write(
                df, to_compact[-1].version, to_compact[0].kind, to_compact[0].start
            )
        )

    def _write(self, df: DataFrame, version: int, kind: str, start: int = 0) -> Commit:
        if kind == _BASE:
            start = max(
                (c.start + 1 for c in self._find(f"{_BASE}/step={version}-*")),
                default=0,
            )
        commit = Commit(version, start, kind, uuid.uuid4().hex)
        df = df.sortWithinPartitions(*self._order) if self._order else df
        writer_without_success_marker(df).orc(self._folder(commit))
        return commit

    def _finish(self, commit: Commit) -> None:
        write_success_marker(self.spark, self._folder(commit))
        _owned_folders.add(self._folder(commit))

    def _expire(self) -> None:
        for folder in _owned_folders.intersection(self.expired()):
            self._remove_own(folder)

    def _remove_own(self, folder: str) -> None:
        _owned_folders.discard(folder)
        hadoop_path, file_system = resolve_hadoop_path(self.spark, folder)
        file_system.delete(hadoop_path, True)


class KeyedTable(AppendTable):
    """A merge-on-read table with one row per key, where each commit upserts rows.

    A commit writes only its own rows, whose keys must be unique and non-null, and readers merge
    them with the base. Files are sorted by key, so key filters skip most data.
    """

    _merges_into_base = True

    def __init__(self, spark: SparkSession, path: str, key: list[str], **upkeep):
        super().__init__(spark, path, order=key, **upkeep)
        self.key = key

    def add(self, counts_df: DataFrame, version: int | None = None) -> None:
        """Increment the stored bigint columns by those of `counts_df`, without reading the table.

        All other columns must be functionally dependent on the key. Cannot be mixed with `commit`.
        """
        self._step(counts_df, version, _ADDED)

    def _combine(self, commits: list[Commit]) -> DataFrame:
        if len(commits) == 1:
            return self._scan(commits)
        if commits[-1].kind == _ADDED:
            return self._summed(super()._combine(commits))
        if commits[0].kind == _BASE:
            return upsert_rows(
                self._scan(commits[:1]), self._combine(commits[1:]), self.key
            )
        recency_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("step"))
        )
        return (
            self._scan(commits)
            .withColumn("age", recency_rank)
            .filter("age = 1")
            .drop("age")
        )

    def _summed(self, df: DataFrame) -> DataFrame:
        counter_cols = [
            name for name, dtype in df.drop(*self.key).dtypes if dtype == "bigint"
        ]
        aggs = [
            F.max("step").alias("step"),
            *[F.sum(name).alias(name) for name in counter_cols],
        ]
        return (
            df.groupBy(df.drop("step", *counter_cols).columns)
            .agg(*aggs)
            .select(df.columns)
        )


def upsert_rows(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """Return all rows of `new`, plus the rows of `old` with no matching key in `new`."""
    return old.join(new, key, "left_anti").select(new.columns).unionByName(new)
