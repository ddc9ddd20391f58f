"""Column expressions for time, the fiscal year and measures. All of them run in the JVM."""
