"""Parameters of the encounter search, as frozen and validated dataclasses.

Every operator takes its thresholds from these objects, so one job can run
the same logic for any area, period and set of rules.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from datetime import datetime, timezone

EARTH_RADIUS_KM = 6371.0088
KM_PER_NAUTICAL_MILE = 1.852
# Equirectangular projection constants: km per degree of latitude, and km
# per degree of longitude at the equator.
KM_PER_DEG_LAT = 110.574
KM_PER_DEG_LON_EQUATOR = 111.320


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0) -> datetime:
    """A timezone-aware UTC datetime."""
    return datetime(year, month, day, hour, minute, second, tzinfo=timezone.utc)


def epoch_micros(moment: datetime) -> int:
    """Microseconds since the epoch of an aware datetime (naive means UTC)."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    delta = moment - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


@dataclass(frozen=True)
class SearchArea:
    """A circle on the sphere: centre in degrees and radius in km."""

    centre_lat: float = 55.225
    centre_lon: float = 14.245
    radius_km: float = 50.0 * KM_PER_NAUTICAL_MILE

    def __post_init__(self) -> None:
        problems = area_problems(self.centre_lat, self.centre_lon, self.radius_km)
        if problems:
            raise ValueError(f"unusable search area {self}: {', '.join(problems)}")

    @classmethod
    def from_nautical_miles(cls, centre_lat: float, centre_lon: float, radius_nm: float) -> SearchArea:
        return cls(centre_lat, centre_lon, radius_nm * KM_PER_NAUTICAL_MILE)

    @property
    def angular_radius(self) -> float:
        """Radius as an angle at the Earth's centre, in radians."""
        return self.radius_km / EARTH_RADIUS_KM

    @property
    def lat_half_width_deg(self) -> float:
        """Half-height in degrees of a box that holds the whole circle."""
        return math.degrees(self.angular_radius)

    @property
    def lon_half_width_deg(self) -> float:
        """Half-width in degrees of a box that holds the whole circle."""
        ratio = math.sin(self.angular_radius) / math.cos(math.radians(self.centre_lat))
        return math.degrees(math.asin(min(1.0, ratio)))

    @property
    def max_abs_lat_deg(self) -> float:
        """Largest absolute latitude any point of the area can have."""
        return abs(self.centre_lat) + self.lat_half_width_deg


def area_problems(centre_lat: float, centre_lon: float, radius_km: float) -> list[str]:
    """Reasons why a circle cannot be searched with a local flat grid."""
    if not radius_km > 0:
        return ["bad_radius"]
    angle = radius_km / EARTH_RADIUS_KM
    if abs(centre_lat) + math.degrees(angle) >= 90:
        return ["reaches_pole"]
    ratio = math.sin(angle) / math.cos(math.radians(centre_lat))
    if ratio >= 1 or abs(centre_lon) + math.degrees(math.asin(ratio)) > 180:
        return ["crosses_antimeridian"]
    return []


@dataclass(frozen=True)
class Period:
    """A UTC time range, start inclusive and end exclusive."""

    start: datetime = field(default_factory=lambda: utc(2021, 12, 1))
    end: datetime = field(default_factory=lambda: utc(2022, 1, 1))

    def __post_init__(self) -> None:
        if epoch_micros(self.end) <= epoch_micros(self.start):
            raise ValueError(f"period ends before it starts: {self}")

    @property
    def start_micros(self) -> int:
        return epoch_micros(self.start)

    @property
    def end_micros(self) -> int:
        return epoch_micros(self.end)


@dataclass(frozen=True)
class CleaningRules:
    """What counts as a stationary, implausible or jumping report."""

    # Lower-case words in the navigational status that mark a vessel that is not under way.
    stationary_words: tuple[str, ...] = ("anchor", "moored", "aground", "not defined")
    max_reported_sog_kn: float = 75.0
    max_implied_sog_kn: float = 75.0
    min_moving_sog_kn: float = 0.6
    min_step_km: float = 0.04
    max_step_gap_s: int = 1800


@dataclass(frozen=True)
class ProximityRules:
    """When two reports of two vessels count as a close encounter."""

    max_separation_m: float = 80.0
    max_time_gap_s: int = 45
    # Grid cell edge as a multiple of the search reach; 2 gives each point
    # at most 8 neighbour cells.
    cell_factor: float = 2.0

    def __post_init__(self) -> None:
        if self.max_separation_m <= 0 or self.max_time_gap_s < 0 or self.cell_factor < 1:
            raise ValueError(f"unusable proximity rules: {self}")


@dataclass(frozen=True)
class SupportRules:
    """How much track both vessels need around an encounter."""

    window_s: int = 600
    min_points: int = 4
    min_before: int = 1
    min_after: int = 1


@dataclass(frozen=True)
class TrackLayout:
    """How per-vessel sequences are split for parallel window functions.

    A vessel's track is cut into time chunks of ``chunk_s`` seconds; window
    functions run per (vessel, chunk) and the chunk edges are stitched
    together afterwards, so a vessel with a huge share of the reports never
    lands in a single task.
    """

    chunk_s: int = 3600


@dataclass(frozen=True)
class EncounterSearch:
    """All parameters of the closest-encounter job."""

    area: SearchArea = field(default_factory=SearchArea)
    period: Period = field(default_factory=Period)
    cleaning: CleaningRules = field(default_factory=CleaningRules)
    proximity: ProximityRules = field(default_factory=ProximityRules)
    support: SupportRules = field(default_factory=SupportRules)
    layout: TrackLayout = field(default_factory=TrackLayout)
    top_k: int = 100

    def __post_init__(self) -> None:
        if self.top_k < 1:
            raise ValueError("top_k must be positive")


DEFAULT_SEARCH = EncounterSearch()
