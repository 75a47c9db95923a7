"""Column expressions shared by the queries. All stay JVM-side."""
