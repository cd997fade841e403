"""Retail-banking analytics on Apache Spark: loading, cleaning, profiling and reporting."""
