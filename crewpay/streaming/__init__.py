"""Structured Streaming jobs for the feeds: punch history, production-control
history and station staffing, all with replay-safe, bucketed state."""
