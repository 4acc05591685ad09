"""Column expressions. All of them run in the JVM and work on both batch and streaming DataFrames."""
