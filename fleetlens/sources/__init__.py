"""Readers and writers for the fleet's stored tables."""
