"""Column expressions. All use built-in Spark functions, so no row leaves the JVM."""
