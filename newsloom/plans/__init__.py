"""Ready-made queries. Each takes a session and a folder of `<table>.parquet` tables.

A query that writes, such as one that runs a job on a copy of the store, does so in scratch space
and returns what it reads back. To keep the output, run the job itself on locations of your own.
"""
