"""ledgerline: a Spark-native retail order pipeline.

Cleans order-line exports, builds a star schema with daily KPIs and monthly
retention cohorts, forecasts revenue with prediction intervals, ingests
delivered CSV files (batch and streaming), profiles the export and runs
data-quality checks, all as DataFrame functions that run on Spark at scale.
"""

__version__ = "0.1.0"
