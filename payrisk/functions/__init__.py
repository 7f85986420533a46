"""Column expressions shared by the operators; all run inside the JVM."""

from payrisk.functions.numeric import avg_half_up, pct_half_up, round_half_up
from payrisk.functions.geo import haversine_km, planar_km, planar_km_literal
from payrisk.functions.timeparse import parse_card_time, parse_date_strict, parse_time_strict

__all__ = ["avg_half_up", "pct_half_up", "round_half_up", "haversine_km",
           "planar_km", "planar_km_literal", "parse_card_time",
           "parse_date_strict", "parse_time_strict"]
