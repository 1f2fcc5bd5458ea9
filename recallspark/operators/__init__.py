"""Relational operators over the recalls fact and the event table."""
