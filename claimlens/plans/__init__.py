"""Named jobs: each reads a data folder of Parquet tables and returns a DataFrame.

Every job takes ``(spark, data_dir)``; jobs with side outputs also take an
optional ``out_dir`` (default: a folder under the session's checkpoint dir).
"""
