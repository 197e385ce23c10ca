"""Readers for landed tables and raw payloads, and table sinks."""
