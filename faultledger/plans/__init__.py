"""Named end-to-end queries. Each takes a SparkSession and a data directory and returns a DataFrame.

The directory either contains the published tables or is a lake root; see ``Inputs``. Queries that write tables also
accept ``lake_root``, which defaults to a new lake in the cluster's shared scratch directory.

Where a query can be expressed in SQL, an adjacent ``.sql`` file of the same name provides an independent reference
implementation in DuckDB's dialect, and the tests check that both return the same result.
"""
