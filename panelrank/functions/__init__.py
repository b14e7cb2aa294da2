"""Native column expressions. Each takes column names or SQL expressions and runs in the JVM."""
