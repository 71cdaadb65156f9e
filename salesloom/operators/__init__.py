"""DataFrame transformations for reshaping, cleaning, auditing and reporting.

Operators aggregate the facts, using map-side partial aggregation, before ranking or comparing.
Window functions therefore process one row per month, product or market, regardless of the size of
the fact table.
"""
