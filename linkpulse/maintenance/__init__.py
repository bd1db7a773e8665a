"""Jobs that keep stored tables small and up to date, each safe to stop and to repeat."""
