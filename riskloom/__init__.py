"""Versioned, nested financial risk records on Spark.

Loads daily drops of nested risk documents, keeps a type-2 history by closing
superseded versions, answers "as known at" questions, joins books of trades
to their risk, and totals sensitivities, all as DataFrame / Spark SQL /
Structured Streaming jobs.
"""

__version__ = "0.1.0"
