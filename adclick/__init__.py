"""Click-through rate (CTR) analysis and prediction for search-advertising logs, on Spark.

Data flows from raw log files to an enriched log, a feature table of position-scaled click
rates, a one-hot encoded training set and a random forest. See the README for the package layout.
"""

__version__ = "0.1.0"
