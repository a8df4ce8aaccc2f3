"""Contact-centre interval KPIs on Spark.

Raw interval exports arrive with every field as text. The package types them without
aborting on bad cells, derives per-interval KPIs and a wait band, and builds the global
summary, per-band segments, per-centre breakdowns, data-quality reports and report
datasets, all as DataFrame plans that run unchanged on one machine or a cluster.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
