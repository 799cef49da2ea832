"""Generic DataFrame operators with no healthcare-specific logic."""
