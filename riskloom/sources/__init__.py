"""Reading and writing tables, CSV exports and deliveries."""
