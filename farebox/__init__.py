"""farebox: multi-agency public-transit analytics on Spark.

Static GTFS timetables and GTFS-Realtime snapshot archives are loaded into
typed, keyed DataFrames; the latest state of every vehicle, trip update and
alert is derived from the append-only entity log; and both are joined into
predicted arrivals (``live_eta``).  Every operator is a DataFrame transform,
so the same code serves batch replays and Structured Streaming micro-batches.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
