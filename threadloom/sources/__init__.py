"""Data sources: directories of compressed dumps, table-backed dumps and input tables."""
