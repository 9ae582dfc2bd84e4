"""Table operators built from Spark DataFrame primitives."""
