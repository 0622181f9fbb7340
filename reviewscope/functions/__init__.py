"""Column builders shared by every operator (JVM-side expressions only)."""
