"""Structured Streaming versions of preparation and the running rollups.

Every query reads projects snapshot files as a file stream with the declared
schema and keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off without losing or repeating rows.
"""
