"""Shelter analyses implemented as DataFrame transformations."""
