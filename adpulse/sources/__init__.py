"""Readers of event tables, topic records and stored results, and their decoders."""
