"""A persistent record of which pipeline steps have completed for which days."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from tillhouse.functions.dates import day_range, group_consecutive_days
from tillhouse.sources.folders import Folder


class CompletionLedger:
    """Tracks completion with empty ``<step>/<start date>_<end date>`` marker files, written after the step's output."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def record(self, step: str, days: Collection[date]) -> None:
        for start, end in group_consecutive_days(days):
            (self.folder / step).write_file(f"{start}_{end}")

    def finished(self, step: str) -> set[date]:
        date_ranges = [
            map(date.fromisoformat, marker.split("_"))
            for marker in (self.folder / step).names()
        ]
        return {day for start, end in date_ranges for day in day_range(start, end)}

    def pending(self, step: str, days: Collection[date]) -> list[date]:
        """Return the ``days`` that ``step`` has not completed, in ascending order."""
        return sorted(set(days) - self.finished(step))
