"""Named jobs over a folder of crawl tables.

Each job takes the Spark session and the folder holding the tables and returns
a DataFrame. Where a job's result can be stated exactly in plain SQL, the
module also carries that SQL (DuckDB dialect, tables as views under their own
names) as a constant named for what it computes; the tests compare the two.
"""
