"""Read-only analyses of the captures, raw tables and hourly facts."""
