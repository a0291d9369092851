"""Readers for landed tables and decoders for the payloads they carry."""
