"""Intermediate report steps, exposed individually for tracing an unexpected value back to its source rows."""
