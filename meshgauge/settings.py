"""Domain constants and job configuration."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

# The 5 GHz channels shared with radar: 52 to 64 and 100 to 144, in steps of 4.
DFS_CHANNELS = tuple(
    str(channel) for channel in (*range(52, 65, 4), *range(100, 145, 4))
)

# The two spellings of the 2.4 GHz band that the optimizer writes.
BAND_24 = "2.4G"
BAND_24_UNDOTTED = "24G"

# Maps each per-band KPI column suffix to its band.
BANDS = {"5g": "5G", "5gl": "5GL", "5gu": "5GU", "6g": "6G", "24g": BAND_24}


@dataclass(frozen=True)
class KpiRules:
    """Deployment-specific options for the KPI definitions.

    Attributes:
        pod_pattern: Case-insensitive substring of the model name that identifies pods. A pod
            never counts as a gateway, even if it reports itself as one.
        merge_24g_spellings: Normalize the band ``24G`` to ``2.4G`` before radios are paired.
            When disabled, ``dormant24g`` counts ``24G`` and the other 2.4 GHz KPIs count
            ``2.4G``, consistent with the dashboard's historical data.
        dfs_channels: The channels that need a radar check before use.
        count_width_changes: Add the ``widthchanges`` KPI, which counts radio pairs whose channel
            width changes. The column is added to an existing summary and is null in older rows.
    """

    pod_pattern: str = "podx"
    merge_24g_spellings: bool = False
    dfs_channels: tuple[str, ...] = DFS_CHANNELS
    count_width_changes: bool = False

    @property
    def optional_kpis(self) -> tuple[str, ...]:
        """Names of the KPI columns enabled in addition to the standard summary schema."""
        return ("widthchanges",) if self.count_width_changes else ()


DEFAULT_RULES = KpiRules()


@dataclass(frozen=True)
class Calendar:
    """A job's run date and its backfill, lookback and retention windows.

    Attributes:
        as_of: The logical run date. Used instead of the system clock, so any day can be rerun.
        backfill_days: Days before the ingest cursor in which missed slots are still loaded.
        lookback_days: Days of rollout outcomes to merge into the summary.
        retention_days: Days to retain staged rows.
    """

    as_of: date
    backfill_days: int = 1
    lookback_days: int = 1
    retention_days: int = 7

    def __post_init__(self) -> None:
        if min(self.backfill_days, self.lookback_days, self.retention_days) < 0:
            raise ValueError("backfill, lookback and retention must not be negative")

    @property
    def first_kept_day(self) -> date:
        return self.as_of - timedelta(days=self.retention_days)

    @property
    def retained_days(self) -> list[date]:
        return [
            self.first_kept_day + timedelta(days=n)
            for n in range(self.retention_days + 1)
        ]

    @property
    def first_outcome_day(self) -> date:
        return self.as_of - timedelta(days=self.lookback_days)
