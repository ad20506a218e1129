"""Dashboard metrics, summaries and extracts."""
