"""Generic DataFrame operators with no customer or listing logic."""
