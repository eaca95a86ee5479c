"""pawprint: Spark jobs that turn landed adoption-listing and GIF-search feeds into
keyed tables and dense daily activity reports.

Every step is a DataFrame-to-DataFrame function built on Spark's public API, so the
whole load, from raw page bodies to the exported report, is one lazy plan that
Catalyst optimizes and that scales out with the cluster.
"""

__version__ = "0.1.0"
