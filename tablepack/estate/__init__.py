"""Ready-to-run jobs over an export estate.

An export estate is a folder of parquet tables: the stored jobs and receivers,
the payload tables they read, the audit logs and a listing of the outbox.
Every function here takes a Spark session and that folder, runs one job with
its usual parameters (all overridable) and returns a DataFrame. Jobs that write
packages or tables put them in a new folder under the session's shared
checkpoint folder.
"""
