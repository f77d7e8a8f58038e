"""Models that estimate fair market prices from listing attributes."""
