"""Statistical models fitted on and applied to price bars."""
