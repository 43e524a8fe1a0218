"""Column expressions shared by every operator."""

from pluvio.functions.calendar import LOCAL, LocalCalendar
from pluvio.functions.numeric import round_half_away_to_int, exact_mean, to_hundredths
from pluvio.functions.geo import EARTH_RADIUS_KM, haversine_km

__all__ = [
    "LOCAL",
    "LocalCalendar",
    "round_half_away_to_int",
    "exact_mean",
    "to_hundredths",
    "EARTH_RADIUS_KM",
    "haversine_km",
]
