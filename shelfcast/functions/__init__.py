"""Column expressions for the business rules. They run in the JVM and trigger no jobs."""
