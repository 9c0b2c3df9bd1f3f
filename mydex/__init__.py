"""mydex: Spark jobs over personal-data export submissions.

The library turns raw export envelopes (one JSON document per upload) into
flat domain tables, cleaned shopping marts and shopping reports.  Every job is
a composition of DataFrame operations so that Catalyst plans it and Spark
spreads the work over the cluster.
"""

__all__ = ["labels"]
