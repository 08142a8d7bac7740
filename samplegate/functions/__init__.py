"""Column expressions for manifest text, file names and ids. All of them run inside the JVM."""
