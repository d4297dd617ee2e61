"""Structured Streaming jobs over arriving review deliveries and collector writes."""
