"""tidepool: event-stream analytics as plain Spark DataFrame functions.

Traffic counts, windows of every kind, windowed top-N, late-data handling,
per-key alerts, order and payment reconciliation, interval joins, sequence
patterns, and the sources and sinks around them.  Every operator is a function
from DataFrames to a DataFrame with an exact batch form; the ones about time or
state also have a Structured Streaming form in :mod:`tidepool.streaming`.
"""

__version__ = "0.1.0"
