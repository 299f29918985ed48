"""Column expressions composed of built-in Spark functions so that they run in the JVM."""
