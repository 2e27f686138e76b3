"""orderflow: order, shipment and order-event data jobs on Apache Spark.

The package is a set of DataFrame-to-DataFrame operators (``operators``,
``functions``), readers and snapshot writers (``sources``), whole jobs with
their fixed parameters (``plans``) and Structured Streaming ingestion
(``streaming``).  Every operator builds a lazy plan; nothing is collected to
the driver except small bounded summaries (row counts, version numbers).
"""

__all__ = ["session", "schemas"]
