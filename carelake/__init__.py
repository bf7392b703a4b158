"""carelake: hospital readmission analytics on Spark.

Raw clinical tables flow through bronze, silver and gold layers into one
labelled feature row per admission; on top of that the package evaluates,
trains and scores readmission models and summarises the scoring service's
request log. Every operator is a function over DataFrames, so the same code
runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
