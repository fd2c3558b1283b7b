"""Column expressions composed of built-in Spark functions, so they run inside the JVM."""
