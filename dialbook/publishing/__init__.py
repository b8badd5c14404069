"""Format results for the Brazilian locale and publish them as sheets."""
