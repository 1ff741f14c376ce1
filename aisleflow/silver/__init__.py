"""Silver layer: typed, validated and deduplicated sales lines, and current stock per store and SKU."""
