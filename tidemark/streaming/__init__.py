"""Continuous loading of landed batch folders."""
