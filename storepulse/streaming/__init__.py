"""Streaming jobs over extract rows arriving in load order."""
