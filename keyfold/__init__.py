"""keyfold: keyed reconciliation of a main feed and satellite feeds on Spark.

Several feeds describe parts of the same entity.  keyfold keeps the latest part
from each feed per entity, holds an entity back until its main data is there,
and publishes either a changelog of progressively enriched records or a
current snapshot, with invalid rows routed to a dead-letter output.  The same
fold runs on batch DataFrames and on Structured Streaming.
"""

from keyfold.schema import FEEDS, STATE_FIELDS, Feed

__all__ = ["FEEDS", "STATE_FIELDS", "Feed"]
