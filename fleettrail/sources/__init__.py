"""Readers for input tables, landed files and configuration."""
