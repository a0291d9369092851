"""Column expressions: every parser and calendar rule runs JVM-side."""
