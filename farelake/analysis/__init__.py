"""Features and price analyses over the stored flights."""
