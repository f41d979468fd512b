"""Column expressions shared by all jobs. All run in the JVM, with no Python UDFs."""
