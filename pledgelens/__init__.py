"""pledgelens: Spark-native analytics for pledge-based fundraising campaigns.

The package turns a fact table of campaign snapshots (``projects``) and its two
dimensions (``categories`` and ``locations``) into data-quality audits, KPI
summaries, outcome profiles, time series, bucketed success rates, leaderboards
and peer rankings.  Every report is a function from DataFrames to a lazy
DataFrame built from Spark's own operators, so Catalyst prunes columns, pushes
filters into the Parquet scan and plans partial aggregation before each shuffle.

Layout:

* ``functions`` - column expressions: epoch conversion, calendar keys, money,
  exact half-away-from-zero rounding and bucket ladders.
* ``sources`` - declared schemas, loading, CSV ingestion and atomic publishing.
* ``operators`` - reusable, skew-aware building blocks: sized dimension joins,
  ranked top-k, per-group ranks, latest snapshot per id, heavy hitters.
* ``plans`` - the reports and jobs themselves.
* ``streaming`` - Structured Streaming versions of preparation and rollups.
"""

__version__ = "0.1.0"
