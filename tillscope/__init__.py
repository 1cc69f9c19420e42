"""tillscope: Spark-native analytics for card fraud, an online shop, retail invoices and telecom churn.

Every capability is a plain function from Spark DataFrames to a Spark DataFrame, so results are
computed by Spark's optimizer and executors rather than on one machine.  The package is split into

* ``sources``   - declared table schemas, readers and CSV / table writers;
* ``functions`` - column expressions shared by many operators (calendar arithmetic, rounding, ratios);
* ``operators`` - the analyses themselves (monitoring KPIs, funnels, cohorts, model evaluation, ...);
* ``plans``     - ready-made jobs over a folder of Parquet tables, one per report;
* ``streaming`` - Structured Streaming ingestion and continuously maintained reports.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
