"""Column expressions: text, JSON, bytes and time helpers (all JVM-side)."""
