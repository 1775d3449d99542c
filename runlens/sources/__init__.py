"""Declared schemas and readers for every input the jobs consume."""
