"""Geospatial analysis of geocoded places, and validation against courier stops."""
