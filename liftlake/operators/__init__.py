"""Domain-agnostic DataFrame operators. Keys, sort orders and watermarks are passed as arguments."""
