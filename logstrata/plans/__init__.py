"""Batch jobs that write and maintain the raw, cleansed and curated layers."""
