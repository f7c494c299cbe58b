"""Readers for the input tables, JSON payloads and export files, each with an explicit schema."""
