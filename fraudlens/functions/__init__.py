"""Column builders shared by every analysis."""
