"""Streaming jobs over the observation feed: upserted tables kept current micro-batch by
micro-batch, with progress saved in a checkpoint folder so a stopped job resumes exactly."""
