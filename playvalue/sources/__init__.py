"""Readers for the landed feeds, parsers for their JSON and HTML payloads, and sinks."""
