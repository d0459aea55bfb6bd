"""The six-horizon PM2.5 forecaster and the table of training runs."""
