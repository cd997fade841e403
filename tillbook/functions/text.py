"""Text normalisation. Trimming removes spaces only; tabs and non-breaking spaces are preserved."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions import ColumnOrName

UNKNOWN_CITY = "Unknown"


def trimmed(name: str) -> Column:
    """Trim leading and trailing spaces, preserving the column name."""
    return F.trim(name).alias(name)


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase text for comparison."""
    return F.lower(F.trim(text))


def clean_city(city: ColumnOrName) -> Column:
    """Trim a city name and capitalise only its first letter. Return `Unknown` if null or blank."""
    name = F.trim(city)
    initial = F.left(name, F.lit(1))
    rest = F.substr(name, F.lit(2))
    return F.when(name != "", F.concat(F.upper(initial), F.lower(rest))).otherwise(
        UNKNOWN_CITY
    )
