"""Log-structured state for iterative algorithms, where each iteration writes only the changed rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from edgeloom.storage.scratch import Snapshot, read_snapshots, snapshot

MAX_SEGMENTS = 16

# A full compaction drops superseded rows once the total row count exceeds this multiple of the largest segment.
MAX_GROWTH = 6


class SegmentedTable:
    """A merge-on-read table of appended segments. ``merge`` reduces any consecutive segments to their live rows."""

    def __init__(self, merge: Callable[[DataFrame], DataFrame]):
        self._merge, self._segments = merge, []

    def __bool__(self) -> bool:
        return bool(self._segments)

    def append(self, segment: Snapshot) -> None:
        """Append a segment. This may compact existing segments first, invalidating earlier results of :meth:`rows`."""
        row_counts = [existing.rows for existing in self._segments]
        if len(row_counts) >= MAX_SEGMENTS:
            self._merge_from(self._first_of_the_small(row_counts))
        elif len(row_counts) >= MAX_SEGMENTS // 2 and sum(
            row_counts
        ) > MAX_GROWTH * max(row_counts):
            self._merge_from(0)
        self._segments.append(segment)

    @staticmethod
    def _first_of_the_small(row_counts: list[int]) -> int:
        """Return the index of the first segment to compact.

        The newer half is always compacted. An older segment is included only if at least as many rows
        follow it as it contains, so each row is rewritten a logarithmic number of times.
        """
        start_index = len(row_counts) // 2
        while start_index and row_counts[start_index - 1] <= sum(
            row_counts[start_index:]
        ):
            start_index -= 1
        return start_index

    def _merge_from(self, start_index: int) -> None:
        old_segments = self._segments[start_index:]
        self._segments[start_index:] = [
            snapshot(self._merge(read_snapshots(old_segments)))
        ]
        for segment in old_segments:
            segment.discard()

    def rows(self) -> DataFrame:
        """Return all rows, including superseded ones. Filter before merging to avoid shuffling unneeded rows."""
        return read_snapshots(self._segments)

    def current(self) -> DataFrame:
        return self._merge(self.rows())
