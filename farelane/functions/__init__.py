"""Column expressions for spatial grids, money, time and report formatting. All run in the JVM."""
