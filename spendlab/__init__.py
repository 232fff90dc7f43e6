"""PySpark reports and regression models for provider payment records."""
