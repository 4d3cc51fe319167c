"""Readers and writers: the raw export, stored tables, CSV files and models."""
