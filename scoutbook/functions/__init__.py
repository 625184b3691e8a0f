"""Column expressions: time parsing, labels and display formats (all JVM-side)."""
