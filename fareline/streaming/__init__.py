"""Incremental jobs: the cleaning, hourly demand and weather enrichment run over trip files as they
arrive, with a checkpoint so that a stopped job resumes where it left off, exactly once."""
