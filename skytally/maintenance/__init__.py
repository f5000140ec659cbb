"""Table maintenance: upserts, change history, compaction and retention."""
