"""Jobs: each binds operators to a folder of store tables, ``(spark, base, ...)``."""
