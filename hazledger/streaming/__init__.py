"""Tables updated incrementally from the movement log with Structured Streaming."""
