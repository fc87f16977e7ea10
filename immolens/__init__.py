"""Spark jobs for classified real-estate listings.

Crawled search and detail pages become listing records; each crawl run is
appended to a snapshot log; the log is consolidated into dated versions and a
latest-state table; attributes are widened into analysis tables; and Spark
MLlib models estimate rents. Every job is a function from DataFrames (or a
folder of tables) to DataFrames, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
