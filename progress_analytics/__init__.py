"""Spark analytics for dated practice logs.

Learners keep logs of study time and typing drills in spreadsheet workbooks
and upload them again as the logs grow.  This package turns the uploaded sheet
rows into one canonical log per learner and course, and derives from it the
period statistics, recent-entry comparisons, relationship models, clusters and
report tables that a learner or a team looks at.

Everything is a plain function from DataFrames to a DataFrame, so the pieces
compose with ``DataFrame.transform`` and run on any Spark cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
