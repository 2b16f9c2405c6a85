"""Output directories made of immutable commits.

Plain Parquet has no transactions, and overwriting a directory deletes the old result before the new one exists. Each
write therefore goes to a new numbered subdirectory, a *commit*, which becomes visible once Spark writes its
``_SUCCESS`` marker. A commit's name encodes which earlier commits it supersedes. Readers never see partial writes,
failed writes need no cleanup, and queries still reading older commits stay valid. Each directory supports one writer
at a time.
"""

import re
import time
from collections import defaultdict, deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import SparkSession

from shopwake.files import Location, ManagedDirectory
from shopwake.session import PLAN_SETTINGS, apply_default_settings
from shopwake.sinks.partitions import SUPERSEDED_DIR
from shopwake.workspace import collecting_steps

# How long a running job retains the commits it has superseded, so that in-flight reads can finish.
GRACE_SETTING = "spark.shopwake.commitGraceSeconds"
_DEFAULT_GRACE_SECONDS = 3600

_COMMIT_NAME_PATTERN = re.compile(r"(\d{10})-since-(\d{10})-(.+)")
_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z][\w-]*")
_SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True, order=True)
class Commit:
    """A single write that supersedes earlier commits numbered ``since`` or higher."""

    number: int
    since: int
    label: str
    path: str


class Retention:
    """Deletes a job run's own superseded commits and finished intermediate tables after the grace period."""

    current: ContextVar["Retention"] = ContextVar("retention")

    def __init__(self, spark: SparkSession, grace_seconds: float | None = None):
        configured_seconds = float(
            spark.conf.get(GRACE_SETTING, str(_DEFAULT_GRACE_SECONDS))
        )
        self._grace_seconds = (
            configured_seconds if grace_seconds is None else grace_seconds
        )
        self._live: dict[str, list[tuple[int, ManagedDirectory]]] = defaultdict(list)
        self._superseded: deque[tuple[float, ManagedDirectory]] = deque()
        self.freed_bytes = 0

    @contextmanager
    def in_charge(self) -> Iterator[None]:
        """Track the commits and intermediate tables this thread creates in the block, then delete expired ones."""
        token = self.current.set(self)
        try:
            with collecting_steps() as intermediate_dirs:
                yield
        finally:
            self.current.reset(token)
        self._superseded.extend(
            (time.monotonic(), directory) for directory in intermediate_dirs
        )
        self.remove_older_than(self._grace_seconds)

    def remove_older_than(self, seconds: float) -> None:
        """Delete directories that have been queued for removal for at least ``seconds``.

        A directory is dequeued only after it is deleted, so an interrupted deletion resumes on the next call.
        """
        while self._superseded and time.monotonic() >= self._superseded[0][0] + seconds:
            directory = self._superseded[0][1]
            size_bytes = directory.size().bytes
            directory.remove()
            self._superseded.popleft()
            self.freed_bytes += size_bytes

    def note(
        self, table_path: str, commit: Commit, directory: ManagedDirectory
    ) -> None:
        live_commits = self._live[table_path]
        while live_commits and live_commits[-1][0] >= commit.since:
            self._superseded.append((time.monotonic(), live_commits.pop()[1]))
        live_commits.append((commit.number, directory))


class CommitFolder:
    """Manages the commits under one path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._location = Location(spark, path)

    def live(self) -> list[Commit]:
        """Return the completed commits that have not been superseded, oldest first."""
        live_commits: list[Commit] = []
        for commit in reversed(self.all()):
            is_superseded = live_commits and commit.number >= live_commits[-1].since
            if not is_superseded and Location(self.spark, commit.path).has(
                _SUCCESS_MARKER
            ):
                live_commits.append(commit)
        return live_commits[::-1]

    def obsolete(self) -> list[Commit]:
        """Return the superseded and failed commits. They are safe to delete once in-flight reads have finished."""
        live_commits = self.live()
        return [
            commit
            for commit in self.all()
            if live_commits and commit < live_commits[-1] and commit not in live_commits
        ]

    def commit(
        self, write_fn: Callable[[str], None], label: str, since: int | None = None
    ) -> Commit:
        """Call ``write_fn`` on a new commit path. The commit appends by default; ``since=0`` replaces all data."""
        number = max((commit.number for commit in self.all()), default=-1) + 1
        since = number if since is None else since
        path = f"{self.path}/{number:010d}-since-{since:010d}-{label}"
        apply_default_settings(self.spark, PLAN_SETTINGS)
        commit = Commit(number, since, label, path)
        directory = ManagedDirectory(self.spark, path, write_fn)
        if not directory.has(_SUCCESS_MARKER):
            raise RuntimeError(
                f"No {_SUCCESS_MARKER} in {path}: enable mapreduce.fileoutputcommitter.marksuccessfuljobs."
            )
        if retention := Retention.current.get(None):
            retention.note(self.path, commit, directory)
        return commit

    def all(self) -> list[Commit]:
        """Return every stored commit, whether live, superseded or incomplete."""
        matches = filter(
            None, map(_COMMIT_NAME_PATTERN.fullmatch, self._location.children())
        )
        return sorted(
            Commit(int(match[1]), int(match[2]), match[3], f"{self.path}/{match[0]}")
            for match in matches
        )


def find_obsolete_paths(
    spark: SparkSession, path: str, depth: int = 3
) -> Iterator[str]:
    """Yield obsolete commit and superseded partition paths for tables at ``path`` or up to ``depth`` levels below."""
    yield from (commit.path for commit in CommitFolder(spark, path).obsolete())
    yield from (
        f"{path}/{SUPERSEDED_DIR}/{name}"
        for name in sorted(Location(spark, f"{path}/{SUPERSEDED_DIR}").children())
    )
    if depth:
        for name in sorted(
            filter(_TABLE_NAME_PATTERN.fullmatch, Location(spark, path).children())
        ):
            yield from find_obsolete_paths(spark, f"{path}/{name}", depth - 1)
