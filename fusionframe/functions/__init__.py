"""Column expressions. Everything here is built from ``pyspark.sql.functions``
so that it stays inside whole-stage codegen."""
