"""Readers and writers at the edges: tables, part files, topics, the bar store."""
