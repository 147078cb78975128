"""Column expressions. Each function takes and returns ``pyspark.sql.Column``."""
