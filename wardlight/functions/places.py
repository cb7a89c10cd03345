"""Column functions for addresses, boroughs and census geographies."""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlight.city import BOROUGH_CODES, BOROUGHS
from wardlight.functions.text import strip

# Census GEOID prefix for ZIP code areas.
ZIP_GEOID_PREFIX = "86000US"


def normalize_address(address: Column) -> Column:
    """Trim and uppercase an address. Empty strings become null; whitespace-only strings become ``''``."""
    return F.when(address != "", F.upper(strip(address)))


def is_borough_name(text: Column) -> Column:
    """Check whether the text is a borough name. Ignores case but does not trim whitespace."""
    return F.upper(text).isin(*BOROUGHS)


def parse_borough(text: Column) -> Column:
    """Return the uppercase borough name, or null if the text is not a borough name."""
    return F.when(is_borough_name(text), F.upper(text))


def decode_borough(code: Column) -> Column:
    """Map a tax-lot code such as ``BK`` to its borough. Returns null for unknown codes."""
    pairs = chain.from_iterable(
        (borough_code, borough) for borough, borough_code in BOROUGH_CODES.items()
    )
    return F.try_element_at(F.create_map(*map(F.lit, pairs)), code)


def geoid_code(geoid: Column) -> Column:
    """The area's own code in a census geoid: ``86000US07002`` gives ``07002``."""
    return F.substring_index(geoid, "US", -1)
