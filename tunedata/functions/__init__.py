"""Column expressions. Everything here compiles to JVM code; no Python runs per row."""
