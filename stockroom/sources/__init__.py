"""Reading raw tables, the declared table specs, and catalog tables."""
