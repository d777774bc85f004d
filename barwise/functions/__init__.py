"""Column-level building blocks: time arithmetic, candle shape, levels, profit."""
