"""Statistical models of prices, demand, stock and salaries."""
