"""Job-ad analytics and application forecasting on Spark.

The layers build on each other in this order:

- ``functions``: column expressions.
- ``sources``: declared schemas, CSV files and directories on shared storage.
- ``operators``: DataFrame transformations and reports.
- ``models``: linear, generalized linear and random forest models, with tuning and evaluation.
- ``workflows`` and ``streaming``: multi-step jobs that write to an output directory.
- ``plans``: named queries that run the above on a directory of Parquet tables.
"""

__version__ = "0.1.0"
