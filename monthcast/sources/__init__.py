"""Declared schemas and readers for the warehouse tables and the holiday calendar."""
