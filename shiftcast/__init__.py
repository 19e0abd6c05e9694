"""Workforce absence analytics and forecasting on Apache Spark.

The package turns raw staffing extracts (roster, standby reserve, area
dictionary, payroll) into cleaned tables, daily analytical tables and keyed
absence series, fits autoregressive models to every series in one Spark job,
and scores their forecasts against a holdout and a mean baseline.

Subpackages:

* ``sources``   -- reading extracts, writing and reading tables and delimited exports
* ``functions`` -- column expressions (text parsing, metrics, correlograms)
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``streaming`` -- Structured Streaming loaders and maintained aggregates
* ``plans``     -- named end-to-end jobs taking ``(spark, data_dir)``
"""

__all__ = ["config"]
