"""Readers for releases and deliveries, and writers for output tables."""
