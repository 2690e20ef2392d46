"""File-based batch jobs: reports, resumable mining and incrementally maintained tables."""
