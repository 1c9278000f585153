"""keystone: catalogue, Q&A, review, graph, chart-data and tabular-learning jobs on Spark.

Every job is a function from DataFrames (or table paths) to a lazy DataFrame built
with the public DataFrame / SQL / MLlib APIs, so Catalyst plans the work and the
caller decides when to run it.
"""

__all__ = ["session"]
