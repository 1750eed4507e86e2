"""Readers: landing tables, file scans with partition discovery."""
