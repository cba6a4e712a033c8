"""Structured Streaming jobs that keep the panel, current fact versions, grades and forecast current."""
