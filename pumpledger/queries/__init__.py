"""Every job and report, exposed as a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` contains the input tables (see ``pumpledger.sources.dataset``) and is read-only. Queries that write
data run the actual job in a new warehouse under the session's shared directory and read the result from there.
"""
