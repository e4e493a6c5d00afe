"""Structured Streaming: continuous loading of landing files and streaming reports."""
