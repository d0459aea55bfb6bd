"""aerocast: air-quality readings, features and PM2.5 forecasts as Spark jobs.

Readings arrive as nested feed documents and as topic messages; they are
parsed, validated, turned into model features, backfilled from history,
used to train six-horizon boosted-tree forecasters and scored in batch or
in a stream.  Every step is a DataFrame -> DataFrame function, shared by
batch and streaming jobs.
"""

__version__ = "0.1.0"
