"""Electricity-network reliability analytics on Apache Spark.

Glossary:

- *company* (``edb``): an electricity distribution business.
- *feeder*: one circuit of a company's network, identified by the composite key ``edb`` and ``feeder_id``.
- *record*: a raw source row, exactly as published.
- *outage*: a deduplicated record with a positive duration. A *fault* is an unplanned outage.
- *SAIDI* and *SAIFI*: minutes without supply per customer, and interruptions per customer. Every record holds its
  own contribution, so both measures are additive. Higher is worse, and rank 1 is the worst company.
"""

__version__ = "0.1.0"
