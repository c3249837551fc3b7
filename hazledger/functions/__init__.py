"""Column expressions shared by the reports. All use built-in Spark functions and run in the JVM."""
