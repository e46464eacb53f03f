"""tallyframe: batch and streaming text, log, ledger and user-record jobs on Spark.

Every job is a function from DataFrames to a DataFrame built from Spark's
built-in column expressions, so Catalyst plans it, filters and projections
reach the scan, and the work spreads over the cluster.  Sources and sinks are
kept apart from the transforms, so each job runs the same on files, tables or
streams.
"""

__version__ = "0.1.0"
