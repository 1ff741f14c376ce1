"""General-purpose DataFrame operators that give exact results even under heavy key skew."""
