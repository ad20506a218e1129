"""Summary metrics for a load."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LoadReport:
    """Counts of rows loaded, inputs quarantined, and inputs skipped because they had nothing to load."""

    loaded: int = 0
    quarantined: int = 0
    skipped: int = 0

    def __add__(self, other: LoadReport) -> LoadReport:
        return LoadReport(
            self.loaded + other.loaded,
            self.quarantined + other.quarantined,
            self.skipped + other.skipped,
        )
