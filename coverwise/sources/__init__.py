"""Readers, writers and stored state."""
