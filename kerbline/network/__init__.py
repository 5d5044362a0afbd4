"""Graph analyses of the trip networks between zones and between bases."""
