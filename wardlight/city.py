"""Reference values for the city and its request export, used as job defaults."""

from datetime import datetime

# Tax-lot code by borough. Order matters: an ambiguous place name resolves to the first matching borough.
BOROUGH_CODES = {
    "QUEENS": "QN",
    "BROOKLYN": "BK",
    "MANHATTAN": "MN",
    "STATEN ISLAND": "SI",
    "BRONX": "BX",
}
BOROUGHS = tuple(BOROUGH_CODES)

# Postal names that map to a borough.
BOROUGH_ALIASES = {"NEW YORK": "MANHATTAN"}

# Sentinel for requests whose borough cannot be resolved.
UNRESOLVED_BOROUGH = "None"

# The state's bounding box, in degrees.
LATITUDE_RANGE = (40.50, 45.01)
LONGITUDE_RANGE = (-79.76, -71.86)

# The city's telephone area codes.
AREA_CODES = ("212", "718", "917")

# Expected range of request timestamps.
PERIOD_START = datetime(2009, 1, 1)
PERIOD_END = datetime(2017, 1, 1)

# Placeholder strings that the export uses for missing values.
MISSING_TOKENS = ("", "N/A", "Unspecified")
