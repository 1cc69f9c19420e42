"""Ready-made reports and jobs over a folder of Parquet tables: each takes ``(spark, folder)``."""
