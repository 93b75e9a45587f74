"""Marker files that track the status of loads into a location.

Parquet has no multi-table transactions, so each load writes a start and a finish marker. Other
reads and loads of the location are rejected between the two.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain, count

from pyspark.sql import SparkSession

from vialflow.sources import files
from vialflow.sources.store import validate_part_name

_STARTED = ".started"
_FINISHED = ".finished"


class UnfinishedLoadError(RuntimeError):
    """A load into the location is still running, or was interrupted and must be rerun."""


@dataclass(frozen=True)
class LoadLog:
    """Tracks started and finished loads for one location."""

    spark: SparkSession
    location: str

    def create(self) -> None:
        """Mark the location as containing loaded tables rather than raw input."""
        files.touch(self.spark, f"{self._folder}/created")

    def exists(self) -> bool:
        """Return whether the location contains loaded tables."""
        return files.exists(self.spark, self._folder)

    def is_finished(self, load_id: str) -> bool:
        """Return whether the given load has finished."""
        return files.exists(self.spark, f"{self._folder}/{load_id}{_FINISHED}")

    def first_unfinished_id(self, load_id: str) -> str:
        """Return ``load_id`` or, if it has finished, a suffixed ID for reloading the same input."""
        rerun_ids = (f"{load_id}-{number}" for number in count(2))
        return next(
            name for name in chain([load_id], rerun_ids) if not self.is_finished(name)
        )

    def require_finished(self, resuming: str | None = None) -> None:
        """Raise if any load, other than the one being resumed, has started but not finished."""
        markers = files.list_names(self.spark, self._folder)
        started, finished = (
            {name.removesuffix(suffix) for name in markers if name.endswith(suffix)}
            for suffix in (_STARTED, _FINISHED)
        )
        unfinished = sorted(started - finished - {resuming})
        if unfinished:
            raise UnfinishedLoadError(
                f"load {', '.join(unfinished)} into {self.location} has not finished"
            )

    @contextmanager
    def loading(self, load_id: str) -> Iterator[None]:
        """Mark a load as started, then as finished if the block exits without an exception."""
        validate_part_name(load_id)
        self.require_finished(resuming=load_id)
        files.touch(self.spark, f"{self._folder}/{load_id}{_STARTED}")
        yield
        files.touch(self.spark, f"{self._folder}/{load_id}{_FINISHED}")

    @property
    def _folder(self) -> str:
        return f"{self.location}/_loads"
