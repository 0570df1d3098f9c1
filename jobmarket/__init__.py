"""Job-market analytics on Spark.

Crawl sightings, captured posting pages, daily snapshots, the staging table and the nested
label table are plain DataFrames; every stage of the daily flow (parse, load, label, clean,
analyse) is a composition of DataFrame operators that Catalyst plans and Spark distributes.
"""

__version__ = "0.1.0"
