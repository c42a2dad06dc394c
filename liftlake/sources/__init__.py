"""Storage I/O for the landing area, the warehouse and scratch space."""
