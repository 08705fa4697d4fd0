"""martsmith: a Spark library that builds, refreshes and checks a retail sales warehouse.

Raw invoice and country files are cleaned into staging tables, shaped into a star schema
(customer, product and datetime dimensions around a sales fact) and summarised in reports.
Alongside the warehouse jobs the library offers table utilities (keys, reshaping, unions,
deduplication, row generators) and data tests that return the rows breaking a rule.

Every function takes and returns Spark DataFrames or Columns, so the work runs on the cluster.
"""

__version__ = "0.1.0"
