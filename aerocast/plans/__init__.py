"""Jobs: each reads named tables from a folder and returns its result as a
DataFrame.  ``tables`` is the folder holding ``<name>.parquet`` tables."""
