"""Column expressions that use only Spark's built-in functions, so they run in generated JVM code."""
