"""Sales warehouse analytics on Spark.

Raw order, customer and product feeds are cleaned into a typed staging
layer, modelled as a star schema (one fact, three dimensions) and reported
on with exact decimal KPIs.  New orders are validated and stored in an
append-only intake store, in batches or with Structured Streaming.
"""

__version__ = "0.1.0"
