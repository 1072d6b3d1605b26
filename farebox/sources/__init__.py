"""Readers for the landed transit archive and its raw payloads."""
