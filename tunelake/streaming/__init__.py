"""Structured Streaming consumers of the play topic and of sign-up requests."""
