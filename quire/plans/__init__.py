"""Complete jobs over a folder of tables, one function per job.

Every job takes the Spark session and the folder holding the tables (one Parquet file
or folder per table, named ``<table>.parquet``) and returns a DataFrame. Jobs that also
write files take an output folder, defaulting to a new folder below the session's
shared checkpoint folder.
"""
