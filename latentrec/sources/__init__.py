"""Readers and writers: line tables, stored factor models."""
