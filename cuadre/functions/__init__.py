"""Column expressions: parsing, money arithmetic and inventory measures.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it runs inside whole-stage code generation.
"""
