"""encore: a Spark-native warehouse and analytics engine for listening activity.

The library validates normalized source tables (genres, artists, songs, listeners,
playlists, playlist membership and a day-grained play log), loads them into a star
schema with type-1 and type-2 dimensions and point-in-time facts, and answers rankings,
monthly timelines, lapse and growth reports and data-completeness checks on either
model. Everything is expressed as DataFrame operations so that Catalyst plans it and
the work spreads over the cluster.

Subpackages:

- ``sources``: table schemas, typed reads, snapshot writes and play ingestion.
- ``functions``: column expressions shared by every job (dates, placeholders).
- ``operators``: reusable relational building blocks (deduplication, integrity checks,
  slowly changing dimension merges, ordered sequences, surrogate keys, top-k,
  approximate sketches, conditional updates).
- ``plans``: the jobs themselves: source metrics, warehouse load, warehouse metrics,
  change-feed replays and reports.
- ``streaming``: Structured Streaming forms of ingestion, monthly counts and the
  listener history.
"""

__version__ = "0.1.0"
