"""cohortcast: subscriber-conversion prediction and store-sales forecasting on Spark.

Two workflows, both expressed as Spark DataFrame plans:

* subscriber prediction -- app event log -> leakage-free first-day cohort -> per-user
  features -> class-weighted boosted trees -> threshold tuning -> evaluation ->
  Shapley attribution;
* sales forecasting -- store sales history -> never-selling series removed ->
  category daily panel -> trend plus pooled residual model -> store-level
  correction -> per-series error metrics.

Sub-packages: ``sources`` (typed readers and ingest), ``functions`` (column
expressions), ``operators`` (DataFrame -> DataFrame building blocks), ``ml``
(estimators, tuning, explanation), ``plans`` (end-to-end jobs over a table
folder) and ``streaming`` (Structured Streaming versions of the incremental jobs).
"""

__version__ = "0.1.0"
