"""Column expressions for legacy text, numbers, dates and identities. All of them run in the JVM."""
