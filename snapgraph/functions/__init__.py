"""Column expressions. All are evaluated in the JVM unless documented otherwise."""
