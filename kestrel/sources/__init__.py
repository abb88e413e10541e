"""Readers for message topics, landed text files and warehouse tables."""
