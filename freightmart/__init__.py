"""freightmart: a Spark-native warehouse for shipment-batch documents.

The package turns sectioned ``key=value`` batch documents into raw header and
line tables, stages and cleans them into a star schema, checks each layer and
computes the operational measures (same-day completion, average batch weight,
overload rate and friends).  Everything is expressed with DataFrame and SQL
operations so that Catalyst plans it and executors run it; nothing is parsed on
the driver.

Layout
------
``functions``  column expressions (label cleaning, parsing of dates, times and
               numbers, surrogate keys)
``operators``  DataFrame -> DataFrame steps: parsing, staging, marts, measures,
               data-quality checks, analyses and document export
``sources``    readers and writers: the landing area, the upload ledger and the
               warehouse folders and tables
``plans``      jobs that compose operators over a folder of input tables
``streaming``  Structured Streaming ingest of landed files
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
