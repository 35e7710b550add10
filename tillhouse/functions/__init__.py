"""Column expressions. All of them are evaluated inside the JVM."""
