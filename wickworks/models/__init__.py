"""Statistical models fitted to daily price history."""
