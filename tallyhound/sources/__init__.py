"""Text file readers and exporters, and crash-safe persistent tables."""
