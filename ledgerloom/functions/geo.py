"""Geographic coordinate parsing and distance calculation."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371

# Validate ranges with a regex, since casting to double can round a value just above 90 down to 90.
_LATITUDE = r"-?0*(?:90(?:\.0++)?|[1-8]?\d(?:\.\d++)?)"
_LONGITUDE = r"-?0*(?:180(?:\.0++)?|(?:1[0-7]|[1-9])?\d(?:\.\d++)?)"


def parse_position(column: str) -> Column:
    """Parse ``latitude,longitude`` from degrees to a struct in radians; null if invalid."""
    return expr(
        rf"""CASE WHEN {column} RLIKE r'^{_LATITUDE},{_LONGITUDE}\z' THEN named_struct(
            'latitude', radians(double(substring_index({column}, ',', 1))),
            'longitude', radians(double(substring_index({column}, ',', -1)))
        ) END"""
    )


def distance_km(start: str, end: str) -> Column:
    """Return the great-circle (haversine) distance in km between two parsed positions."""
    haversine = f"""pow(sin(({end}.latitude - {start}.latitude) / 2), 2)
        + cos({start}.latitude) * cos({end}.latitude)
        * pow(sin(({end}.longitude - {start}.longitude) / 2), 2)"""
    return expr(f"2 * {EARTH_RADIUS_KM} * asin(sqrt(least({haversine}, 1D)))")
