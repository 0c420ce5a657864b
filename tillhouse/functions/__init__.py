"""Column expressions and date helpers. Everything here runs inside the JVM; there are no UDFs."""
