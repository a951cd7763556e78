"""Column functions that compile to built-in Spark expressions and run in the JVM."""
