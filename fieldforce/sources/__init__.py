"""Reading exports and reading and writing the typed tables."""
