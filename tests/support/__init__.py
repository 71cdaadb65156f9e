"""Test helpers: synthetic rows and files, reference implementations, and assertions."""
