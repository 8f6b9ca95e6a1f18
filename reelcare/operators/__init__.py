"""Domain-agnostic relational operators that stay parallel under key skew."""
