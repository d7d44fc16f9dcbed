"""Column expressions. Each one stays inside the JVM and none starts a job."""
