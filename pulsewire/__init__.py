"""pulsewire: live-reaction analytics on Spark.

Counts audience emoji reactions in event-time windows and fans each window's
winner out to subscriber topics; routes, archives and searches structured
service logs; and detects failed nodes from gaps in their heartbeats.

Every transform is a plain ``DataFrame -> DataFrame`` function, so the same
code runs over stored tables (batch) and over Structured Streaming sources.
"""

__version__ = "0.1.0"
