"""Settings that affect pipeline results, with defaults for the standard daily run."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace

# Markets and index families that the daily jobs read. KONEX bars are stored but never used.
TRADED_MARKETS = ("KOSPI", "KOSDAQ", "ETF")
INDEX_FAMILIES = ("KOSPI", "KOSDAQ", "KOSPI200", "SECTOR")


@dataclass(frozen=True)
class UniverseSpec:
    """Eligibility criteria for the investable universe on a date. Thresholds are inclusive."""

    name: str = "core_equity_etf"
    min_price: float = 1_000
    min_turnover: float = 100_000_000
    include_etf: bool = True


@dataclass(frozen=True)
class FeatureSpec:
    """Window lengths of a feature set, measured in bars rather than days.

    ``history_months`` is the maximum lookback in calendar months, including the current bar's month; ``None`` disables
    the limit. It prevents a return from spanning a trading halt of many months.
    """

    name: str = "core_v1"
    return_bars: tuple[int, ...] = (5, 20, 60)
    volatility_bars: int = 20
    turnover_bars: int = 20
    breakout_bars: int = 20
    strength_bars: int = 20
    benchmark_family: str = "KOSPI"
    history_months: int | None = 7

    def __post_init__(self) -> None:
        if (
            min(*self.return_bars, self.turnover_bars, self.breakout_bars) < 1
            or self.volatility_bars < 2
        ):
            raise ValueError(
                "windows need at least one bar, and volatility at least two"
            )
        if self.strength_bars not in self.return_bars:
            raise ValueError("strength_bars must be one of return_bars")

    @property
    def measures(self) -> list[str]:
        """Names of the numeric feature columns computed from an instrument's own bars."""
        return_columns = [f"ret_{bars}d" for bars in self.return_bars]
        return [
            *return_columns,
            f"vol_{self.volatility_bars}d",
            f"adv_{self.turnover_bars}d",
        ]

    @property
    def columns(self) -> list[str]:
        """Names of all feature columns, in schema order."""
        return [*self.measures, self.breakout, "relative_strength_vs_benchmark"]

    @property
    def bars_needed(self) -> int:
        """Number of trailing bars needed to compute the features of an instrument's latest bar, including that bar."""
        return (
            max(
                *self.return_bars,
                self.volatility_bars,
                self.breakout_bars,
                self.turnover_bars - 1,
            )
            + 1
        )

    @property
    def breakout(self) -> str:
        """Name of the breakout flag column."""
        return f"breakout_{self.breakout_bars}d"


@dataclass(frozen=True)
class ValidationSpec:
    """Thresholds below which the daily data quality checks report a warning."""

    minimum_rows: int = 1
    minimum_coverage: float = 0.90


@dataclass(frozen=True)
class AdjustmentSpec:
    """The version label for stored factors, and whether a date needs its disclosure sync to be research-ready."""

    factor_version: str = "v1_corporate_action"
    require_sync: bool = True


@dataclass(frozen=True)
class CalendarSpec:
    """Trading calendar settings.

    With ``weekday_rule``, the daily run needs no calendar feed: it populates the calendar for the run date and the
    preceding ``refresh_days`` days.
    """

    weekday_rule: bool = False
    refresh_days: int = 10


@dataclass(frozen=True)
class CatchupSpec:
    """Which trading dates a backfill reprocesses in addition to those that are not research-ready."""

    include_ready: bool = False
    include_unsynced: bool = False


@dataclass(frozen=True)
class EnvelopeSpec:
    """Response envelope of a source that reports its own status. Empty ``success_values`` disables the status check."""

    status_key: str = "status"
    success_values: tuple[str, ...] = ("000",)
    list_key: str = "list"


@dataclass(frozen=True)
class Settings:
    """Top-level run configuration. Each attribute corresponds to one section of a TOML file."""

    universe: UniverseSpec = field(default_factory=UniverseSpec)
    features: FeatureSpec = field(default_factory=FeatureSpec)
    validation: ValidationSpec = field(default_factory=ValidationSpec)
    adjustment: AdjustmentSpec = field(default_factory=AdjustmentSpec)
    calendar: CalendarSpec = field(default_factory=CalendarSpec)
    catchup: CatchupSpec = field(default_factory=CatchupSpec)
    disclosures: EnvelopeSpec = field(default_factory=EnvelopeSpec)

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        """Load settings from a TOML document, using the defaults for omitted values."""
        return cls().overriding(tomllib.loads(text))

    def overriding(self, sections: Mapping[str, Mapping[str, object]]) -> Settings:
        """Return these settings with the given overrides applied. Unknown sections or keys raise ``ValueError``."""
        settings = self
        for section, values in sections.items():
            if section not in {f.name for f in fields(self)}:
                raise ValueError(f"unknown settings section [{section}]")
            spec = getattr(settings, section)
            unknown_keys = set(values) - {f.name for f in fields(spec)}
            if unknown_keys:
                raise ValueError(
                    f"unknown keys in [{section}]: {', '.join(sorted(unknown_keys))}"
                )
            overrides = {
                key: tuple(value) if isinstance(value, list) else value
                for key, value in values.items()
            }
            settings = replace(settings, **{section: replace(spec, **overrides)})
        return settings
