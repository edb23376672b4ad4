"""startide: star-trend analytics over hourly event archives, built on PySpark.

The library is a set of functions from DataFrames to DataFrames:

* ``sources``    read the raw tables (archive fetch log, archive lines, the hourly
                 store, the live star feed, lookups, model replies) with declared
                 schemas, and write the hourly store and dated snapshots;
* ``functions``  column expressions shared by the operators (time windows, name
                 parsing, JSON field access);
* ``operators``  the analytic building blocks: ingest, trends, enrichment and
                 approximate counting;
* ``plans``      end-to-end jobs that compose operators into the hourly ingest,
                 the trending report and the daily boards;
* ``streaming``  Structured Streaming versions of the hourly counts and the
                 trending board.

Every operator takes its clock (``as_of``) explicitly; nothing reads the wall clock.
"""

__version__ = "0.1.0"
