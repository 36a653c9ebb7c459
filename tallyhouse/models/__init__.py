"""Models fitted to the sales history: prices, demand, segments, risks and recommendations."""
