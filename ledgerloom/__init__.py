"""ledgerloom: a daily customer and order ELT built on Spark DataFrames.

Changed customer and order records travel through headerless CSV stage files
into append-only raw tables, are cleaned by staging models, and become a star
schema: an order fact and a customer dimension segmented by spend, order
frequency and tenure.  Revenue reports, data-quality checks that stop a bad
run, freshness metrics and table layouts for large scans sit on top.

Every transformation is a function from DataFrames to a DataFrame built from
built-in Spark expressions, so Catalyst sees one plan per query.
"""

__all__ = ["params", "schemas"]
