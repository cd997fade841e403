"""Strict parsing of raw input strings. Invalid values become null instead of raising an error.

Spark's casts are lenient: they accept padding, `2025-07`, `1e3` and `yes`. Each value is therefore
validated against the expected format before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DateType, DecimalType, LongType

_PATTERNS_BY_TYPE = {
    DateType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    DecimalType: r"-?[0-9]+([.][0-9]+)?",
    LongType: r"-?[0-9]+",
    BooleanType: r"[01]",
}


def parse(text: Column, data_type: DataType) -> Column:
    """Parse a date, decimal, long or boolean, rounding extra decimal places half away from zero."""
    well_formed = text.rlike(rf"\A{_PATTERNS_BY_TYPE[type(data_type)]}\z")
    return F.when(well_formed, text.try_cast(data_type))
