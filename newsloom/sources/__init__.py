"""Readers and writers for input tables, the store, exports and scratch tables."""
