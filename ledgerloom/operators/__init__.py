"""Reusable DataFrame -> DataFrame operators; nothing here knows about particular tables."""
