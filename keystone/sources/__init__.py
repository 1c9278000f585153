"""Readers and writers: typed tables, delimited text, edge files, landed pages, graph export."""
