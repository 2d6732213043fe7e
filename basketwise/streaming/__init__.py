"""Incremental versions of the purchase aggregates, fed by nightly purchase loads.

Loads land as Parquet files in a landing folder; ``arrivals`` reads that folder as a stream
in arrival order, ``sink`` upserts each micro-batch into a partitioned Parquet table, and
``jobs`` holds the five incremental jobs (day groups, recency scores, latest purchases,
weekly channel sales and the ratings table merged load by load).
"""
