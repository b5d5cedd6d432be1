"""Readers and normalizers for the raw input tables."""
