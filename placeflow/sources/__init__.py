"""Readers, writers and stores for batch and streaming jobs."""
