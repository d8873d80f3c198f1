"""Column expressions for strings, timestamps and numbers. All run natively in the JVM."""
