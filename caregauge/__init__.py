"""County health indicators, benchmarks and KPI scorecards on Apache Spark."""

__version__ = "0.1.0"
