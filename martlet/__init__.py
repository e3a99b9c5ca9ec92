"""martlet: a Spark-native retail mart.

Turns raw item change logs, promotion windows and purchase logs (orders with
JSON baskets) into a star schema with item history, point-in-time prices and
promotion attribution; loads it in full or incrementally; checks it with data
tests and basket reconciliation; and answers category, product, customer and
co-purchase questions. Every step is a function from DataFrames to a DataFrame.
"""

__version__ = "0.1.0"
