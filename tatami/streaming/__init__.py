"""Continuous parsing of stored pages as a crawler saves them (Structured Streaming)."""
