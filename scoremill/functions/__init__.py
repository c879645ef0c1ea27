"""Column expressions that use only built-in Spark functions, so all processing stays in the JVM."""
