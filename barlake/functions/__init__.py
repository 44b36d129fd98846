"""Column expressions for tickers, timestamps, paths and prices. All run in the JVM, without Python UDFs."""
