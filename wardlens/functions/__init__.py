"""Column expressions composed of built-in Spark functions, so they run in the JVM."""
