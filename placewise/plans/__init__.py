"""DataFrame plans for descriptive analysis and data quality checks.

Each source is aggregated to the output grain before it is joined. Joins therefore see one row per
place and year regardless of the input row count, so skewed places do not skew the shuffle.
"""
