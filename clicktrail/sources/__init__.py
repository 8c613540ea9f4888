"""Readers and writers: raw inputs, CSV, JSON documents and stored tables."""
