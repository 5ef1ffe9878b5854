"""Ready-to-run jobs: each takes a session and a folder of Parquet tables, binds only
the tables it needs, and returns the report as a lazy DataFrame."""
