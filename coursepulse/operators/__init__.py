"""Multi-step DataFrame operators shared by the reports: top-k, skew tools, sessions, interval
joins, co-occurrence counts, near duplicates, components, keyed merges and incremental state."""
