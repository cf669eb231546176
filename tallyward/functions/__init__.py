"""Column expressions shared by the jobs. All are built from Spark built-ins and run in the JVM."""
