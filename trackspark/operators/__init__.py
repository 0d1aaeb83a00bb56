"""DataFrame-to-DataFrame operators over observations, tracks, windows, models and errors."""
