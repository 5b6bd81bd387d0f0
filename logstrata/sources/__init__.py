"""Readers and writers for log files, layer CSV, and catalog, versioned and scratch tables."""
