"""Readers of the input tables and text folders, and writers of text outputs."""
