"""Column expressions for text, dates, money and business rules, using Spark built-in functions."""

from pyspark.sql import Column

ColumnOrName = Column | str
