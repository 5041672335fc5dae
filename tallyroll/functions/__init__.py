"""Reusable Column builders shared by every report layer."""
