"""mutewire: message moderation on Spark.

Turns changelogs of per-user block lists and banned words into current rule
tables, drops messages whose recipient has blocked their author, and masks
banned words in the rest.  The same DataFrame operators run as a batch job,
as a point-in-time replay of history, or as a Structured Streaming query that
picks up rule changes while it runs.
"""

__version__ = "0.1.0"
