"""civicflow: a Spark-native warehouse for municipal service requests.

Landed request records and raw API pages are de-duplicated, scoped,
normalised into operational tables, cleaned, loaded into a star schema and
reported on, all as DataFrame operators that Catalyst plans and that scale
with the cluster.
"""

__all__ = ["session", "schemas"]
