"""keystamp: keyed stream enrichment on Spark.

Core events (facts) are held briefly per key, stamped with the newest known
lookup update for the same key (a slowly changing dimension), and released;
keys that stay idle for the time to live are forgotten.  The same rules run as
a batch DataFrame job for backfills and as a Structured Streaming job for live
data.
"""

from keystamp.config import JoinSettings

__all__ = ["JoinSettings"]
