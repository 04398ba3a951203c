"""Relational operators over parsed export documents and their records."""
