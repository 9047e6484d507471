"""Readers for export documents and stored model replies."""
