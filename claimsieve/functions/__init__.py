"""Column expressions for dates, money, numbers and CSV text. All run inside the JVM."""
