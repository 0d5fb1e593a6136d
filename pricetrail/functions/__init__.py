"""Column expressions that parse page text into typed values. All of them run in the JVM."""
