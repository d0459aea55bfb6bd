"""DataFrame -> DataFrame operators.  None of them collects data to the
driver; each is a plan of built-in Spark expressions, joins, aggregates and
windows, so the same code serves a micro-batch and a full table."""
