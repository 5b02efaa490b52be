"""File-based tables with atomic overwrite, append and upsert.

Overwriting a directory in place loses the table if the job fails midway, and cannot be done while
reading that directory. Each write therefore goes to a new directory and becomes visible only once its
commit marker exists. Readers see either the old or the new state, and nothing is ever deleted.
"""

import json
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysieve.errors import require
from paysieve.operators.keyed import greatest_per_key, with_keys_of, without_keys_of
from paysieve.operators.prefilter import split_by_candidate_keys
from paysieve.runtime import PARQUET_OPTIONS, estimate_size_bytes, fits_broadcast
from paysieve.sources.files import HadoopFileSystem

COMMIT_MARKER = "_committed.json"
BATCH_COLUMN = "_batch"
# Compact above MANY_UPSERTS active commits if the deltas reach REWRITE_RATIO of the base size; always above MAX_UPSERTS.
MANY_UPSERTS, MAX_UPSERTS = 16, 512
REWRITE_RATIO = 0.25


@dataclass(frozen=True)
class FileFormat:
    name: str
    write_options: Mapping[str, object] = field(default_factory=dict)
    read_options: Mapping[str, object] = field(default_factory=dict)


_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

PARQUET = FileFormat("parquet", PARQUET_OPTIONS)
# Null is written as an empty field and the empty string as "". The reader distinguishes them only if
# nullValue is non-empty, so use a random sentinel that no file contains.
CSV = FileFormat(
    "csv",
    write_options={
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    read_options={
        **_CSV_DIALECT,
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": uuid4().hex,
    },
)


@dataclass(frozen=True)
class Commit:
    """A completed write. A snapshot (`whole`) supersedes all earlier commits; a delta only those with the same tag."""

    path: str
    serial: int
    whole: bool
    tag: str

    @classmethod
    def at(cls, path: str) -> "Commit":
        serial, commit_type, _attempt_id, tag = path.rsplit("/", 1)[1].split(".", 3)
        return cls(path, int(serial), commit_type == "whole", tag)


class CommitFolder:
    """A directory of commits. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = HadoopFileSystem(spark, path)
        self._known: list[Commit] = []

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first. Commits are immutable and cached, so later calls list only newer ones."""

        def list_commits(serial_pattern: str) -> list[Commit]:
            markers = self._files.glob(
                f"{self.path}/{serial_pattern}.*/{COMMIT_MARKER}"
            )
            return [Commit.at(marker.rsplit("/", 1)[0]) for marker in markers]

        known_commits = self._known or list_commits("*")
        while known_commits and (
            next_commits := list_commits(f"{known_commits[-1].serial + 1:08d}")
        ):
            known_commits = known_commits + next_commits
        self._known = known_commits
        return known_commits

    def newest(self, tag: str | int | None = None) -> Commit | None:
        """Return the latest commit, optionally filtered by `tag`, or None if there is none."""
        return next(
            (
                commit
                for commit in reversed(self.commits())
                if tag is None or commit.tag == str(tag)
            ),
            None,
        )

    def tagged(self, tag: str | int) -> Commit:
        commit = self.newest(tag)
        if commit is None:
            raise FileNotFoundError(f"nothing is committed as {tag} in {self.path}")
        return commit

    def begin(self, tag: str | int, whole: bool = False) -> str:
        """Return the directory path for a new write. Readers ignore it unless it is committed."""
        if not re.fullmatch(r"[\w.-]+", str(tag)):
            raise ValueError(f"{tag!r} may hold only letters, digits, '_', '.' and '-'")
        latest_commit = self.newest()
        serial = latest_commit.serial + 1 if latest_commit else 1
        return f"{self.path}/{serial:08d}.{'whole' if whole else 'part'}.{uuid4().hex[:8]}.{tag}"

    def finish(self, folder: str, metadata: Mapping[str, object]) -> None:
        self._files.write_text(
            f"{folder}/{COMMIT_MARKER}", json.dumps(metadata, default=str)
        )

    def details(self, commit: Commit) -> dict:
        return json.loads(self._files.read_text(f"{commit.path}/{COMMIT_MARKER}"))

    def live(self) -> list[Commit]:
        """Return the active commits that make up the current state, oldest first."""
        active_by_tag: dict[str, Commit] = {}
        for commit in self.commits():
            if commit.whole:
                active_by_tag.clear()
            active_by_tag[commit.tag] = commit
        return sorted(active_by_tag.values(), key=lambda commit: commit.serial)


@dataclass(frozen=True)
class PendingCommit:
    """A staged write. `rows` reads the written files, which stay invisible to table readers until `commit`."""

    rows: DataFrame
    commit: Callable[[], DataFrame]


class Table(CommitFolder):
    """A table that supports full overwrites and appends of tagged deltas."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: FileFormat = PARQUET
    ):
        super().__init__(spark, path)
        self.file_format = file_format

    def draft(
        self,
        rows: DataFrame,
        tag: str | int = "all",
        *,
        whole: bool = True,
        source: object = None,
    ) -> PendingCommit:
        """Write `rows` without committing them. `source` is stored with the commit as lineage metadata."""
        folder = self.begin(tag, whole)
        rows.write.save(folder, self.file_format.name, **self.file_format.write_options)
        written_df = self._load([folder], rows.schema)

        def commit() -> DataFrame:
            self.finish(folder, {"schema": rows.schema.jsonValue(), "source": source})
            return written_df

        return PendingCommit(written_df, commit)

    def replace(
        self,
        rows: DataFrame,
        tag: str | int = "all",
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Overwrite the table with `rows` and return a DataFrame over the written files.

        `check` validates the written rows before the commit; if it raises, the table is unchanged.
        """
        staged_write = self.draft(rows, tag)
        if check:
            check(staged_write.rows)
        return staged_write.commit()

    def put(self, tag: str | int, rows: DataFrame) -> DataFrame:
        """Append `rows`, replacing any earlier delta with this `tag`, and return a DataFrame over the written files."""
        return self.draft(rows, tag, whole=False).commit()

    def read(self, tag: str | int | None = None) -> DataFrame:
        """Read the current table state, or the latest commit with `tag`."""
        return self.read_commits(self.live() if tag is None else [self.tagged(tag)])

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        if not commits:
            raise FileNotFoundError(f"nothing is committed in {self.path}")
        return self._load([commit.path for commit in commits], self.schema(commits[-1]))

    def schema(self, commit: Commit) -> StructType:
        return StructType.fromJson(self.details(commit)["schema"])

    def source(self, tag: str | int | None = None) -> object:
        """Return the `source` metadata of the latest commit, optionally filtered by `tag`, or None if absent."""
        commit = self.newest(tag)
        return commit and self.details(commit).get("source")

    def is_worth_rewriting(self) -> bool:
        """Return whether compaction is due. The thresholds keep its cost proportional to the data added."""
        active = self.live()
        if len(active) <= MANY_UPSERTS:
            return False
        base_size, delta_size = (
            estimate_size_bytes(self.read_commits(commits))
            for commits in (active[:1], active[1:])
        )
        return delta_size >= REWRITE_RATIO * base_size or len(active) > MAX_UPSERTS

    def _load(self, paths: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.load(
            paths, self.file_format.name, schema, **self.file_format.read_options
        )


class AppendLog:
    """An append-only table written by micro-batch ID and periodically compacted using `compact`."""

    def __init__(
        self,
        table: Table,
        compact: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self._table, self._compact = table, compact

    def read(self) -> DataFrame:
        return self._table.read()

    def before(self, batch_id: int) -> DataFrame | None:
        """Read the rows of earlier micro-batches, if any, excluding output from a failed attempt at `batch_id`."""
        prior_commits = [
            commit for commit in self._table.live() if commit.tag != str(batch_id)
        ]
        return self._table.read_commits(prior_commits) if prior_commits else None

    def append(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Append a micro-batch, replacing any failed attempt, and return a DataFrame over the written files."""
        if self._table.is_worth_rewriting() and not self._table.newest(batch_id):
            self._table.replace(self._compact(self.read()))
        return self._table.put(batch_id, rows)


class KeyedTable:
    """A merge-on-read table with one current row per key, updated by batches of upserts.

    Each batch writes only its changed rows, and reads take the latest version of each key. Deltas are
    compacted periodically. Batch IDs must increase. Batches that were already applied are skipped, so
    replays are idempotent.
    """

    def __init__(self, table: Table, key: Sequence[str]):
        self._table = table
        self.key = list(key)

    def batches(self) -> list[int]:
        """Return the IDs of the applied batches, in order."""
        return [int(commit.tag) for commit in self._table.commits() if not commit.whole]

    def pending(self, batch_ids: Iterable[int]) -> list[int]:
        """Return the `batch_ids` that have not been applied yet, in order."""
        applied_ids = self.batches()
        new_ids = sorted(set(batch_ids).difference(applied_ids))
        if new_ids and applied_ids:
            require(
                new_ids[0] > applied_ids[-1],
                f"batch {new_ids[0]} comes after {applied_ids[-1]} in {self._table.path}",
            )
        return new_ids

    def unapplied(self, fingerprints: Mapping[int, str]) -> list[int]:
        """Return the pending batch IDs, raising if the source fingerprint of an applied batch has changed."""
        for batch_id in fingerprints.keys() & self.batches():
            require(
                self.source(batch_id) == fingerprints[batch_id],
                f"batch {batch_id} has other records than when it was applied to {self._table.path}; "
                "deliver the difference as a new batch, or rebuild into a new output",
            )
        return self.pending(fingerprints)

    def source(self, batch_id: int) -> object:
        return self._table.source(batch_id)

    def upsert(self, batch_id: int, rows: DataFrame, source: object = None) -> None:
        """Upsert `rows`, which must be unique by key, and store `source` in the commit metadata."""
        if not self.pending([batch_id]):
            return
        # Compact before writing so that the latest batch is always a separate delta.
        if self._table.is_worth_rewriting():
            self._table.replace(self._current(self._table.live(), None))
        batch_df = rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        self._table.draft(batch_df, batch_id, whole=False, source=source).commit()

    def changes(self, batch_ids: Iterable[int]) -> DataFrame:
        """Return the rows upserted by the given batches."""
        return self._table.read_commits(self._commits_of(batch_ids)).drop(BATCH_COLUMN)

    def latest_changes(self, batch_ids: Iterable[int]) -> DataFrame:
        """Return the latest row per key within the given batches. No other batch is read."""
        return self._current(self._commits_of(sorted(batch_ids)), None).drop(
            BATCH_COLUMN
        )

    def _commits_of(self, batch_ids: Iterable[int]) -> list[Commit]:
        commits_by_tag = {commit.tag: commit for commit in self._table.commits()}
        return [commits_by_tag[str(batch_id)] for batch_id in batch_ids]

    def read(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Read the current rows. Pass `columns`, including the key, to prune the others from the scan."""
        return self._current(self._table.live(), columns).drop(BATCH_COLUMN)

    def read_before_last_batch(self, columns: Sequence[str] | None = None) -> DataFrame:
        return self._current(self._table.live()[:-1], columns).drop(BATCH_COLUMN)

    def matching(
        self, rows: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Look up the current rows for the keys in `rows`, which should be materialized and have few rows per key."""
        commits = self._table.live()
        versions_df = self._versions(commits, columns)
        if not fits_broadcast(rows.select(*self.key)):
            versions_df, _ = split_by_candidate_keys(versions_df, rows, self.key)
        versions_df = with_keys_of(versions_df, rows, self.key)
        latest_df = (
            greatest_per_key(versions_df, self.key, [BATCH_COLUMN])
            if len(commits) > 1
            else versions_df
        )
        return latest_df.drop(BATCH_COLUMN)

    def _versions(
        self, commits: Sequence[Commit], columns: Sequence[str] | None
    ) -> DataFrame:
        versions_df = self._table.read_commits(commits)
        return versions_df.select(*columns, BATCH_COLUMN) if columns else versions_df

    def _current(
        self, commits: Sequence[Commit], columns: Sequence[str] | None
    ) -> DataFrame:
        # Deduplicate only the small deltas; the large base commit just needs filtering.
        base_df = self._versions(commits[:1], columns)
        if len(commits) == 1:
            return base_df
        changes_df = self._versions(commits[1:], columns)
        latest_df = greatest_per_key(changes_df, self.key, [BATCH_COLUMN])
        if not fits_broadcast(changes_df.select(*self.key)):
            base_df, unchanged_df = split_by_candidate_keys(
                base_df, changes_df, self.key
            )
            latest_df = unchanged_df.unionByName(latest_df)
        return without_keys_of(base_df, changes_df, self.key).unionByName(latest_df)
