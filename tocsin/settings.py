"""Shared job settings, with their defaults and allowed ranges."""

from __future__ import annotations

import math
import os
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from pathlib import Path
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

# Inclusive ranges of the numeric settings.
_RANGES = {
    "test_share": (0.05, 0.5),
    "season": (1, 8784),
    "n_trees": (10, 1000),
    "tuning_trials": (2, 100),
    "max_iterations": (1, 100_000),
    "degradation_threshold": (0.0, 5.0),
    "drift_threshold": (0.0, 5.0),
    "max_requests": (1, 10_000),
    "window_seconds": (1, 3600),
    "slo_p95_seconds": (0.01, 30.0),
    "slo_error_rate": (0.0, 1.0),
    "stream_batch_bytes": (0, math.inf),
    "stream_retention_seconds": (0, math.inf),
}
# CSV timestamp formats: `wall` (local time), `offset` (with UTC offset) or `auto` (detected per
# value). `by_source` uses `wall` for local files and `offset` for remote files.
TIME_FORMATS = ("by_source", "wall", "offset", "auto")


@dataclass(frozen=True)
class Settings:
    """Configuration for alert ingestion, modelling and monitoring. Paths are job arguments."""

    project_name: str = "Alert forecasts"

    # Input
    source_type: str = "local_csv"
    time_zone: str = "Europe/Kyiv"
    time_format: str = "by_source"
    time_column: str = "timestamp"
    region_column: str = "region"  # Empty for CSV files without regions.
    column_map: Mapping[str, str] = field(
        default_factory=lambda: {"began": "timestamp", "area": "region"}
    )
    alert_type: str = "air_raid"
    history_regions: Sequence[int] | None = (
        None  # The region_uid values to load; None for all.
    )
    strict: bool = False
    stream_batch_bytes: int = (
        256 << 30
    )  # Maximum input size per micro-batch; 0 for unlimited.

    # Output
    target: str = (
        "alert_count"  # Count column name and lag column prefix in prepared tables.
    )
    regional_features: bool = False
    stream_retention_seconds: float = (
        3600  # How long a running stream retains superseded commits.
    )

    # Models
    lags: Sequence[int] = (1, 24)
    test_share: float = 0.2
    season: int = 24
    arima_order: Sequence[int] = (1, 0, 0)
    arima_seasonal_order: Sequence[int] = (0, 0, 0)  # Used by the first ARIMA baseline.
    seasonal_order: Sequence[int] = (1, 0, 0)  # Used by the second ARIMA baseline.
    max_iterations: int = 300  # Iteration limit per maximum likelihood optimization.
    n_trees: int = 100
    seed: int = 42
    tuning: bool = False
    tuning_trials: int = 10
    register_tuned: bool = True
    production_model: str = "boosted_global"

    # Monitoring
    monitoring: bool = True
    degradation_threshold: float = 0.15
    drift_check: bool = True
    drift_threshold: float = 0.25

    # Forecast service
    max_requests: int = 60
    window_seconds: int = 60
    exempt_paths: Sequence[str] = ("/health", "/metrics")
    slo_p95_seconds: float = 0.5
    slo_error_rate: float = 0.01

    def __post_init__(self) -> None:
        for name, (low, high) in _RANGES.items():
            if not low <= getattr(self, name) <= high:
                raise ValueError(f"{name} must lie between {low} and {high}")
        if self.time_format not in TIME_FORMATS:
            raise ValueError(f"time_format must be one of {TIME_FORMATS}")
        if not self.target.isidentifier():
            raise ValueError("target must be a name of letters, digits and underscores")
        for name in ("arima_order", "arima_seasonal_order", "seasonal_order"):
            order = getattr(self, name)
            if len(order) != 3 or min(order) < 0:
                raise ValueError(f"{name} must be three numbers, none negative")
        try:
            ZoneInfo(self.time_zone)
        except ZoneInfoNotFoundError as error:
            raise ValueError(f"Unknown time zone: {self.time_zone}") from error

    @classmethod
    def load(cls, path: str | Path | None = None) -> Settings:
        """Load the defaults, overridden by a flat TOML file and then by ``TOCSIN_*`` env vars.

        Env vars are used verbatim for string settings and parsed as TOML values otherwise.
        """
        overrides = (
            tomllib.loads(Path(path).read_text(encoding="utf-8")) if path else {}
        )
        unknown_keys = sorted(
            overrides.keys() - {setting.name for setting in fields(cls)}
        )
        if unknown_keys:
            raise ValueError(f"Unknown settings: {unknown_keys}")
        for setting in fields(cls):
            env_value = os.environ.get(f"TOCSIN_{setting.name.upper()}")
            if env_value is not None:
                is_string = isinstance(setting.default, str)
                overrides[setting.name] = (
                    env_value
                    if is_string
                    else tomllib.loads(f"value = {env_value}")["value"]
                )
        return cls(**overrides)


DEFAULTS = Settings()
