"""Column-expression builders. Everything here returns a ``pyspark.sql.Column`` evaluated
inside the JVM (whole-stage codegen); no Python runs per row."""
