"""Readers and writers: landing lines and listings, Bronze, Silver and versioned tables."""
