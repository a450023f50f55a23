"""Postcode parsing and normalization, ignoring case and spaces."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    left,
    lit,
    nullif,
    regexp_replace,
    regexp_substr,
    replace,
    translate,
    upper,
    when,
)

_INWARD_LENGTH = 3
_SHORTEST_POSTCODE = 5


def postcode_district(postcode: Column) -> Column:
    """Extract the district by dropping the last three characters (``tn22 5dl`` -> ``TN22``); null if too short."""
    normalized = translate(postcode, ascii_lowercase + " ", ascii_uppercase)
    length = F.length(replace(postcode, lit(" ")))
    return when(length >= _SHORTEST_POSTCODE, left(normalized, length - _INWARD_LENGTH))


def postcode_area(district: Column) -> Column:
    """Extract the leading letters of a district (``TN22`` -> ``TN``); null if there are none."""
    return regexp_substr(district, lit(r"\A[A-Z]+"))


def normalize_match_key(text: Column) -> Column:
    """Normalize a postcode or address to uppercase ASCII letters and digits; null if there are none."""
    return nullif(upper(regexp_replace(text, "[^A-Za-z0-9]+", "")), lit(""))
