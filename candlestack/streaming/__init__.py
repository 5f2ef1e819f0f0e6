"""Structured Streaming jobs that keep the tables current as data arrives."""
