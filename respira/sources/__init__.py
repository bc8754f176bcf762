"""Readers for the lake's inputs: the archive listing and the decoded record tables."""
