"""folio: retail analytics and order processing for an online book shop, on Spark.

Operators are plain functions from DataFrames to DataFrames (``folio.operators``).
Jobs in ``folio.plans`` read the shop's tables from a folder and run one operator
over them; ``folio.streaming`` keeps the same state current from streams.
"""
