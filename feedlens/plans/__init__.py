"""Reports and jobs.

``feedlens.plans.reports`` and friends build plans from DataFrames;
``feedlens.plans.jobs`` wires them to tables under a root folder, one
function of ``(spark, root)`` per named query.
"""
