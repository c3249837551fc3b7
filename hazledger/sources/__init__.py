"""Utilities for reading source extracts and writing tables."""
