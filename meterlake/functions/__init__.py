"""Column expressions shared by the jobs; all are JVM-side built-ins."""
