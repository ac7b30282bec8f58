"""Feature configuration and feature storage."""
