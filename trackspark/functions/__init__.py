"""Column expressions: number parsing and finiteness, great-circle distance, display labels."""

from trackspark.functions.geo import haversine_km, wrap_longitude
from trackspark.functions.numeric import (
    clean_reading,
    is_finite,
    nan_to_null,
    parse_decimal,
    safe_span,
    within,
)

__all__ = [
    "clean_reading",
    "haversine_km",
    "is_finite",
    "nan_to_null",
    "parse_decimal",
    "safe_span",
    "within",
    "wrap_longitude",
]
