"""Structured Streaming loaders that keep the bronze tables current as data lands."""
