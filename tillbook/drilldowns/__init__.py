"""Detail rows and intermediate results for tracing report metrics back to their source."""
