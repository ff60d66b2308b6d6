"""tickforge: incremental price-tick analytics on Apache Spark.

Messages land in an append-only raw (bronze) table, are deduplicated, parsed
and unpivoted into a clean tick (silver) table, and rolled up into daily
open/high/low/close bars (gold) in a chosen time zone.  Every step is a plain
DataFrame transformation, so Catalyst plans, prunes and pushes down as usual.
"""

from tickforge.config import FeedConfig, DEFAULT_CONFIG

__all__ = ["FeedConfig", "DEFAULT_CONFIG"]
